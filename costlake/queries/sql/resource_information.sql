-- uses: resource_dimension, cost_fact
SELECT resource_name, status, pct_change, trend, forecast_cost
FROM resource_dimension LEFT JOIN cost_fact USING (resource_key)
QUALIFY rank() OVER (PARTITION BY resource_key ORDER BY usage_ts DESC) = 1
