-- By how much each resource's running total rose in each hour.
-- uses: typed_snapshots
SELECT subscription_id, resource_group, resource_name, hour_start, cost - coalesce(lag(cost) OVER (
    PARTITION BY subscription_id, resource_group, resource_name, hour_start::DATE ORDER BY hour_start), 0) AS rise
FROM (
    SELECT *, date_trunc('hour', usage_ts) AS hour_start
    FROM typed_snapshots
    WHERE cost IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY subscription_id, resource_group, resource_name, hour_start ORDER BY usage_ts DESC, cost DESC
    ) = 1
)
