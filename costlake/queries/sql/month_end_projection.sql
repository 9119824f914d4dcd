-- uses: group_day_costs
WITH calendar AS (
    SELECT resource_group, as_of, unnest(generate_series(min(usage_day), as_of, INTERVAL 1 DAY))::DATE AS today
    FROM (SELECT *, max(usage_day) OVER () AS as_of FROM group_day_costs)
    GROUP BY resource_group, as_of
), series AS (
    SELECT calendar.*, today - as_of AS x, coalesce(day_cost, 0) AS y
    FROM calendar
    LEFT JOIN group_day_costs AS billed ON billed.resource_group IS NOT DISTINCT FROM calendar.resource_group
        AND usage_day = today
), lines AS (
    SELECT resource_group, as_of, sum(y) FILTER (WHERE today >= date_trunc('month', as_of)) AS month_to_date,
        if(count(*) = 1, 0, regr_slope(y, x)) AS slope, if(count(*) = 1, sum(y), regr_intercept(y, x)) AS level
    FROM series
    GROUP BY resource_group, as_of
)
SELECT resource_group, as_of, month_to_date, month_to_date + coalesce(list_sum(
    [greatest(level + slope * x, 0) FOR x IN generate_series(1, last_day(as_of) - as_of)]), 0) AS projected_cost
FROM lines
