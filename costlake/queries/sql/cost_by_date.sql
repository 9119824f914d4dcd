-- uses: silver_history
SELECT usage_ts::DATE AS usage_day, sum(cost) AS total_cost
FROM silver_history
WHERE usage_ts IN (SELECT max(usage_ts) FROM silver_history GROUP BY usage_ts::DATE)
GROUP BY ALL
