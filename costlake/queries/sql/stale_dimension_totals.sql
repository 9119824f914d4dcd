-- uses: daily_close
WITH assigned AS (
    SELECT cost, 1 AS one, (
        SELECT min(resource_key) FROM stored_resources AS stored
        WHERE stored.resource_name = closed.resource_name AND stored.subscription_id = closed.subscription_id
            AND stored.resource_group IS NOT DISTINCT FROM closed.resource_group
    ) AS resource_key
    FROM daily_close AS closed
)
SELECT resource_key, resource_name, count(one) AS closes, sum(cost) AS total_cost
FROM stored_resources FULL JOIN assigned USING (resource_key)
GROUP BY ALL
