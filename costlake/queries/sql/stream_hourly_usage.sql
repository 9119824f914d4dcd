-- uses: timed_charges
SELECT date_trunc('hour', used_at) AS hour_start, resource_group, currency, count(*) AS charges,
    count(*) FILTER (WHERE reported_at > used_at + INTERVAL 1 HOUR) AS late_charges, sum(cost) AS cost
FROM timed_charges
GROUP BY ALL
