-- uses: timed_bronze
WITH snapshots AS (
    SELECT DISTINCT resource_id, subscription_id, resource_group, provider, resource_name, cost, currency,
        usage_ts,
        CASE WHEN regexp_full_match(data_ref, '\d{4}-\d\d-\d\d') THEN try_cast(data_ref AS DATE) END
            AS partition_date
    FROM timed_bronze
    WHERE data_ref = (SELECT max(data_ref) FROM bronze_costs) AND resource_id IS NOT NULL
        AND usage_ts IS NOT NULL
), flagged AS (
    SELECT *, max(usage_ts) OVER (PARTITION BY resource_name) AS last_ts,
        CASE WHEN last_ts = max(usage_ts) OVER () THEN 'Ativo' ELSE 'Inativo' END AS status
    FROM snapshots
), ended AS (
    SELECT * FROM flagged
    UNION ALL
    SELECT * REPLACE (
        0.0 AS cost, (usage_ts::DATE + 1)::TIMESTAMP AS usage_ts, usage_ts::DATE + 1 AS partition_date)
    FROM flagged
    WHERE status = 'Inativo' AND usage_ts = last_ts
), lagged AS (
    SELECT *, lag(cost) OVER (
        PARTITION BY resource_name
        ORDER BY usage_ts, cost NULLS FIRST, subscription_id, resource_group NULLS FIRST, provider,
            currency NULLS FIRST
    ) AS previous
    FROM ended
)
SELECT subscription_id, resource_group, provider, resource_name, status, cost,
    CASE WHEN previous <> 0 THEN round(((cost - previous) / previous * 100)::VARCHAR::DECIMAL(38, 19), 2)::DOUBLE
        ELSE 0 END AS pct_change,
    currency, usage_ts, partition_date
FROM lagged
