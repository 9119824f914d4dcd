-- uses: minute_levels
SELECT usage_day, count(*) AS trials, avg(abs(line - cost)) AS line_mae, avg(abs(naive - cost)) AS naive_mae
FROM (
    SELECT usage_day, cost, last_value(cost) OVER earlier AS naive,
        regr_intercept(cost, x) OVER earlier + regr_slope(cost, x) OVER earlier * x AS line
    FROM (SELECT *, usage_ts::DATE AS usage_day, epoch(usage_ts::TIME) AS x FROM minute_levels)
    WINDOW earlier AS (
        PARTITION BY subscription_id, resource_group, resource_name, usage_day ORDER BY usage_ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier >= 2
)
GROUP BY usage_day
