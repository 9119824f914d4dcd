-- The highest known cost of each resource and minute.
-- uses: typed_snapshots
SELECT subscription_id, resource_group, resource_name, usage_ts, max(cost) AS cost
FROM typed_snapshots
WHERE cost IS NOT NULL
GROUP BY ALL
