-- uses: typed_snapshots
SELECT subscription_id, resource_group, resource_name, provider, cost, currency, usage_ts,
    date_diff('minute', usage_ts, max(usage_ts) OVER ()) AS minutes_missing
FROM typed_snapshots
QUALIFY minutes_missing > 0
    AND usage_ts = max(usage_ts) OVER (PARTITION BY subscription_id, resource_group, resource_name)
