-- uses: minute_levels
SELECT *, lag(usage_ts) OVER same_day AS previous_ts, lag(cost) OVER same_day AS previous_cost,
    previous_cost - cost AS fall
FROM minute_levels
WINDOW same_day AS (PARTITION BY subscription_id, resource_group, resource_name, usage_ts::DATE ORDER BY usage_ts)
QUALIFY cost < previous_cost
