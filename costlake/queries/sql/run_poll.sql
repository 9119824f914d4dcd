-- uses: timed_charges
SELECT used_at::DATE AS usage_day, sum(cost) AS pre_tax_cost, strftime(poll_ts, '%Y-%m-%dT%H:%M') AS usage_date,
    resource_group, resource_id, currency
FROM (SELECT *, date_trunc('minute', max(used_at) OVER ()) AS poll_ts FROM timed_charges)
WHERE used_at >= poll_ts - INTERVAL 2 MINUTE
GROUP BY ALL
