-- uses: daily_close
WITH runs AS (
    SELECT *, usage_day - (row_number() OVER (
        PARTITION BY subscription_id, resource_group, resource_name, provider, currency ORDER BY usage_day
    ))::INT AS run
    FROM daily_close
)
SELECT subscription_id, resource_group, resource_name,
    (row_number() OVER (PARTITION BY subscription_id, resource_group, resource_name ORDER BY min(usage_day)))::INT
        AS period_number,
    provider, currency, min(usage_day) AS valid_from, max(usage_day) AS valid_to,
    max(usage_day) = (SELECT max(usage_day) FROM daily_close) AS is_current, sum(cost) AS total_cost
FROM runs
GROUP BY subscription_id, resource_group, resource_name, provider, currency, run
