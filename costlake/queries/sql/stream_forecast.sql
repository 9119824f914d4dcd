-- uses: consume_messages
SELECT resource_path, usage_ts::DATE AS usage_day, count(*) AS points, max(usage_ts) AS last_ts,
    CASE WHEN points < 2 THEN NULL WHEN min(x) = max(x) THEN avg(cost)
        ELSE regr_intercept(cost, x) + regr_slope(cost, x) * (max(x) + 600) END AS forecast_cost
FROM (SELECT DISTINCT resource_path, usage_ts, epoch(usage_ts::TIME) AS x, cost FROM consume_messages)
WHERE cost IS NOT NULL
GROUP BY resource_path, usage_day
