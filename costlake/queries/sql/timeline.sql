-- uses: gold_history
SELECT * EXCLUDE (usage_epoch, forecast_cost) FROM gold_history
