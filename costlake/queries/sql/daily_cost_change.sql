-- uses: day_costs
WITH calendar AS (
    SELECT unnest(generate_series(min(usage_day) + 1, max(usage_day), INTERVAL 1 DAY))::DATE AS usage_day
    FROM day_costs
), pairs AS (
    SELECT usage_day, today, yesterday
    FROM (SELECT resource_id, usage_day, day_cost AS today FROM day_costs)
    FULL JOIN (SELECT resource_id, usage_day + 1 AS usage_day, day_cost AS yesterday FROM day_costs)
        USING (resource_id, usage_day)
)
SELECT usage_day, count(today) FILTER (WHERE yesterday IS NULL) AS added_resources,
    count(yesterday) FILTER (WHERE today IS NULL) AS dropped_resources,
    count(today + yesterday) AS kept_resources,
    coalesce(sum(today) FILTER (WHERE yesterday IS NULL), 0) AS added_cost,
    coalesce(sum(yesterday) FILTER (WHERE today IS NULL), 0) AS dropped_cost,
    coalesce(sum(today) FILTER (WHERE yesterday IS NOT NULL), 0) AS kept_cost,
    coalesce(sum(yesterday) FILTER (WHERE today IS NOT NULL), 0) AS kept_previous_cost
FROM calendar LEFT JOIN pairs USING (usage_day)
GROUP BY usage_day
