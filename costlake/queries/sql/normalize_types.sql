-- uses: timed_bronze
SELECT resource_id AS resource_path, resource_group, cost, currency, usage_ts,
    CASE WHEN regexp_full_match(data_ref, '\d{4}-\d\d-\d\d') THEN try_cast(data_ref AS DATE) END AS partition_date
FROM timed_bronze
