-- uses: dated_exports
SELECT regexp_extract(resource_id, '/providers/([^/]+)/', 1) AS provider, currency,
    CASE WHEN span = 0 THEN 'day' WHEN span < 7 THEN 'week' WHEN span < 31 THEN 'month' ELSE 'longer' END AS lifetime,
    count(DISTINCT resource_id) AS resources, sum(pre_tax_cost) AS total_cost
FROM (
    SELECT *, max(usage_day) OVER resource - min(usage_day) OVER resource AS span
    FROM dated_exports
    WHERE isfinite(pre_tax_cost) AND resource_id IS NOT NULL
    WINDOW resource AS (PARTITION BY resource_id)
)
GROUP BY ALL
