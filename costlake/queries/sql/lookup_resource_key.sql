-- uses: typed_snapshots
SELECT (
        SELECT min(resource_key) FROM stored_resources AS stored
        WHERE stored.resource_name = polled.resource_name AND stored.subscription_id = polled.subscription_id
            AND stored.resource_group IS NOT DISTINCT FROM polled.resource_group
    ) AS resource_key,
    cost, usage_ts
FROM typed_snapshots AS polled
