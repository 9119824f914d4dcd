-- uses: timed_bronze
SELECT data_ref, count(*) AS stored_rows,
    count(DISTINCT (pre_tax_cost, usage_date, resource_group, resource_id, currency)) AS distinct_rows,
    min(usage_ts) AS first_usage_ts, max(usage_ts) AS last_usage_ts,
    count(*) FILTER (WHERE strftime(usage_ts, '%Y-%m-%d') < data_ref) AS late_rows,
    data_ref = (SELECT max(data_ref) FROM bronze_costs) AS is_newest
FROM timed_bronze
GROUP BY data_ref
