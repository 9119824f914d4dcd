-- What each resource was billed each day, added as decimals so that float noise decides no comparison.
-- uses: dated_exports
SELECT resource_id, usage_day, sum(pre_tax_cost::VARCHAR::DECIMAL(38, 22)) AS exact_cost,
    exact_cost::VARCHAR::DOUBLE AS day_cost
FROM dated_exports
WHERE isfinite(pre_tax_cost) AND resource_id IS NOT NULL
GROUP BY resource_id, usage_day
