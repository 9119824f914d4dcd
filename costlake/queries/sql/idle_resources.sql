-- uses: typed_snapshots
SELECT subscription_id, resource_group, resource_name, last_charged_ts, min(usage_ts) AS idle_since,
    count(*) AS idle_snapshots
FROM (
    SELECT *, max(usage_ts) OVER () AS as_of, max(usage_ts) FILTER (WHERE cost <> 0) OVER (
        PARTITION BY subscription_id, resource_group, resource_name) AS last_charged_ts
    FROM typed_snapshots
)
WHERE last_charged_ts IS NULL OR (usage_ts > last_charged_ts AND last_charged_ts <= as_of - INTERVAL 24 HOUR)
GROUP BY subscription_id, resource_group, resource_name, last_charged_ts
HAVING bool_or(cost = 0 AND usage_ts = as_of)
