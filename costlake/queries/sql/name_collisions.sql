-- uses: typed_snapshots
SELECT resource_name, count(DISTINCT resource_path) AS paths,
    count(DISTINCT (subscription_id, resource_group)) AS resources,
    count(DISTINCT usage_ts) FILTER (WHERE paths_then > 1) AS contested_minutes
FROM (
    SELECT *, count(DISTINCT resource_path) OVER (PARTITION BY resource_name, usage_ts) AS paths_then
    FROM typed_snapshots
)
GROUP BY resource_name
HAVING paths > 1
