-- uses: typed_snapshots
SELECT resource_path, resource_group, currency, cost, usage_ts, subscription_id, provider, resource_name
FROM typed_snapshots
QUALIFY usage_ts = max(usage_ts) OVER (PARTITION BY subscription_id, resource_group, resource_name)
