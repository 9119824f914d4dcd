-- uses: typed_snapshots
WITH latest_day AS (
    SELECT *, epoch(usage_ts::TIME) AS x
    FROM typed_snapshots
    WHERE cost IS NOT NULL
    QUALIFY usage_ts::DATE = max(usage_ts::DATE) OVER (PARTITION BY subscription_id, resource_group, resource_name)
)
SELECT subscription_id, resource_group, resource_name, count(*) AS points, max(usage_ts) AS last_ts,
    CASE WHEN points < 2 THEN NULL WHEN min(x) = max(x) THEN avg(cost)
        ELSE regr_intercept(cost, x) + regr_slope(cost, x) * (max(x) + 600) END AS forecast_cost,
    CASE WHEN points < 2 THEN NULL WHEN min(x) = max(x) THEN avg(cost)
        ELSE regr_intercept(cost, x) + regr_slope(cost, x) * 86400 END AS day_end_cost
FROM latest_day
GROUP BY subscription_id, resource_group, resource_name
