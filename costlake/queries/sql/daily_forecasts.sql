-- uses: gold_history
SELECT subscription_id, resource_group, resource_name, partition_date, max(forecast_cost) AS forecast_cost
FROM gold_history
GROUP BY ALL
