-- What each resource group was billed each day.
-- uses: dated_exports
SELECT resource_group, usage_day, sum(pre_tax_cost) AS day_cost
FROM dated_exports
WHERE isfinite(pre_tax_cost)
GROUP BY ALL
