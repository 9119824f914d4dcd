-- uses: timed_bronze
SELECT resource_id AS resource_path, subscription_id, resource_group, provider, resource_name, cost, currency,
    usage_ts,
    CASE WHEN regexp_full_match(min(data_ref), '\d{4}-\d\d-\d\d') THEN try_cast(min(data_ref) AS DATE) END
        AS partition_date
FROM timed_bronze
WHERE resource_id IS NOT NULL AND usage_ts IS NOT NULL
GROUP BY resource_id, subscription_id, resource_group, provider, resource_name, cost, currency, usage_ts
