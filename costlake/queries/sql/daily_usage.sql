-- uses: timed_charges
SELECT used_at::DATE AS usage_day, resource_group, resource_id, currency, count(*) AS charges, sum(cost) AS cost
FROM timed_charges
GROUP BY ALL
