-- uses: typed_snapshots
SELECT subscription_id, resource_group, resource_name, usage_ts::DATE AS usage_day, usage_ts AS close_ts, cost,
    provider, currency,
    count(*) OVER (PARTITION BY subscription_id, resource_group, resource_name, usage_day) AS snapshots
FROM typed_snapshots
QUALIFY row_number() OVER (
    PARTITION BY subscription_id, resource_group, resource_name, usage_day
    ORDER BY usage_ts DESC, cost DESC NULLS LAST, provider DESC, currency DESC NULLS LAST
) = 1
