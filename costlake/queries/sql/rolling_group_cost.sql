-- uses: group_day_costs
WITH calendar AS (
    SELECT resource_group, unnest(generate_series(min(usage_day), max(usage_day), INTERVAL 1 DAY))::DATE AS today
    FROM group_day_costs
    GROUP BY resource_group
)
SELECT calendar.resource_group, today AS usage_day,
    coalesce(sum(day_cost) FILTER (WHERE billed.usage_day = today), 0) AS day_cost,
    coalesce(sum(day_cost) FILTER (WHERE billed.usage_day > today - 7), 0) AS week_cost,
    coalesce(sum(day_cost) FILTER (WHERE billed.usage_day >= date_trunc('month', today)), 0) AS month_to_date
FROM calendar
JOIN group_day_costs AS billed ON billed.resource_group IS NOT DISTINCT FROM calendar.resource_group
    AND billed.usage_day <= today
GROUP BY calendar.resource_group, today
