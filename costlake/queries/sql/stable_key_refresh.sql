-- uses: hourly_refresh, dimension_upsert
WITH gate AS (
    SELECT 1 FROM landing_files WHERE regexp_full_match(object_name, 'inbound/[^/_.][^/]*\.json')
), merged AS (
    SELECT *, min(resource_key) OVER (PARTITION BY subscription_id, resource_group, resource_name) AS fact_key
    FROM dimension_upsert
)
SELECT merged.* EXCLUDE (merge_action, fact_key), coalesce(fact_rows, 0) AS fact_rows, last_usage_ts, total_cost
FROM merged
LEFT JOIN hourly_refresh AS fresh ON merged.resource_key = fact_key AND merged.resource_name = fresh.resource_name
    AND merged.subscription_id = fresh.subscription_id
    AND merged.resource_group IS NOT DISTINCT FROM fresh.resource_group
WHERE EXISTS (SELECT * FROM gate)
UNION ALL
SELECT *, 0, NULL, NULL FROM stored_resources WHERE NOT EXISTS (SELECT * FROM gate)
