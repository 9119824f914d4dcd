-- uses: gold_history, resource_dimension
SELECT resource_key, cost, pct_change, forecast_cost, usage_ts
FROM gold_history AS gold
JOIN resource_dimension AS resource ON gold.resource_name = resource.resource_name
    AND gold.subscription_id = resource.subscription_id
    AND gold.resource_group IS NOT DISTINCT FROM resource.resource_group
