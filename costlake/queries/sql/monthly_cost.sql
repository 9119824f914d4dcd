-- uses: dated_exports
WITH monthly AS (
    SELECT coalesce(regexp_extract(resource_id, '/subscriptions/([^/]+)/resourcegroups', 1), '') AS subscription_id,
        currency, date_trunc('month', usage_day)::DATE AS month_start, sum(pre_tax_cost) AS total_cost,
        count(DISTINCT resource_id) AS resources
    FROM dated_exports
    WHERE isfinite(pre_tax_cost)
    GROUP BY ALL
)
SELECT this.*, earlier.total_cost AS previous_cost, this.total_cost / nullif(earlier.total_cost, 0) AS cost_ratio
FROM monthly AS this
LEFT JOIN monthly AS earlier ON this.subscription_id = earlier.subscription_id
    AND this.currency IS NOT DISTINCT FROM earlier.currency
    AND this.month_start = earlier.month_start + INTERVAL 1 MONTH
