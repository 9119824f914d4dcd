-- uses: timed_bronze
SELECT resource_id, usage_ts, count(DISTINCT cost) AS cost_values, min(cost) AS min_cost, max(cost) AS max_cost
FROM timed_bronze
WHERE resource_id IS NOT NULL AND usage_ts IS NOT NULL
GROUP BY resource_id, usage_ts
HAVING cost_values > 1
