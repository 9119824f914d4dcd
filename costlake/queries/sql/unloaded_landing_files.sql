-- uses: landing_cleanup, landed_lines
SELECT object_name, modified_at, count(*) FILTER (WHERE is_record AND NOT is_loaded) AS unloaded_records,
    count(*) FILTER (WHERE NOT is_record) AS bad_lines
FROM (
    SELECT object_name, modified_at, is_record, EXISTS (
        SELECT 1 FROM bronze_costs AS stored
        WHERE stored.pre_tax_cost IS NOT DISTINCT FROM line.pre_tax_cost
            AND stored.usage_date IS NOT DISTINCT FROM line.usage_date
            AND stored.resource_group IS NOT DISTINCT FROM line.resource_group
            AND stored.resource_id IS NOT DISTINCT FROM line.resource_id
            AND stored.currency IS NOT DISTINCT FROM line.currency
    ) AS is_loaded
    FROM landing_cleanup JOIN landed_lines AS line USING (object_name)
)
GROUP BY object_name, modified_at
HAVING unloaded_records + bad_lines > 0
