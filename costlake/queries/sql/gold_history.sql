-- uses: silver_history
WITH points AS (
    SELECT *, CASE WHEN cost IS NOT NULL THEN epoch(usage_ts) - epoch(min(usage_ts) OVER series) END AS x
    FROM silver_history
    WINDOW series AS (PARTITION BY subscription_id, resource_group, resource_name, partition_date)
)
SELECT * EXCLUDE (x),
    CASE WHEN pct_change > 0 THEN 'Subindo' WHEN pct_change < 0 THEN 'Descendo' ELSE 'Estável' END AS trend,
    epoch(usage_ts)::BIGINT AS usage_epoch,
    CASE WHEN count(x) OVER series < 2 THEN NULL
        WHEN min(x) OVER series = max(x) OVER series THEN avg(cost) OVER series
        ELSE regr_intercept(cost, x) OVER series + regr_slope(cost, x) OVER series * (max(x) OVER series + 600)
    END AS forecast_cost
FROM points
WINDOW series AS (PARTITION BY subscription_id, resource_group, resource_name, partition_date)
