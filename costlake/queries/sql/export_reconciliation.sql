-- uses: typed_snapshots, day_costs
WITH polled AS (
    SELECT resource_path, usage_ts::DATE AS usage_day, last(cost ORDER BY usage_ts, cost) AS polled_cost
    FROM typed_snapshots
    WHERE cost IS NOT NULL
    GROUP BY ALL
), billed AS (
    SELECT resource_id AS resource_path, usage_day, day_cost AS billed_cost FROM day_costs
)
SELECT resource_path, usage_day, polled_cost, billed_cost,
    CASE WHEN billed_cost IS NULL THEN 'polled_only' WHEN polled_cost IS NULL THEN 'billed_only'
        WHEN abs(polled_cost - billed_cost) <= 0.01 * abs(billed_cost) THEN 'match' ELSE 'differs' END AS verdict
FROM polled FULL JOIN billed USING (resource_path, usage_day)
WHERE usage_day IN (SELECT usage_day FROM polled INTERSECT SELECT usage_day FROM billed)
