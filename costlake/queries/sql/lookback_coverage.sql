-- uses: timed_charges
SELECT used_at::DATE AS usage_day, currency, count(*) AS charges, count(*) FILTER (WHERE is_missed) AS missed_charges,
    coalesce(sum(cost), 0) AS cost, coalesce(sum(cost) FILTER (WHERE is_missed), 0) AS missed_cost
FROM (SELECT *, minute(used_at) % 5 IN (1, 2) AS is_missed FROM timed_charges)
GROUP BY ALL
