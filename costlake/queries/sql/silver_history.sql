-- uses: typed_snapshots
WITH flagged AS (
    SELECT *, max(usage_ts) OVER (PARTITION BY subscription_id, resource_group, resource_name) AS last_ts,
        CASE WHEN last_ts = max(usage_ts) OVER () THEN 'Ativo' ELSE 'Inativo' END AS status
    FROM typed_snapshots
), ended AS (
    SELECT * FROM flagged
    UNION ALL
    SELECT * REPLACE (
        0.0 AS cost, (usage_ts::DATE + 1)::TIMESTAMP AS usage_ts, usage_ts::DATE + 1 AS partition_date)
    FROM flagged
    WHERE status = 'Inativo' AND usage_ts = last_ts
), lagged AS (
    SELECT *, lag(cost) OVER (
        PARTITION BY subscription_id, resource_group, resource_name
        ORDER BY usage_ts, cost NULLS FIRST, provider, currency NULLS FIRST, partition_date NULLS FIRST
    ) AS previous
    FROM ended
)
SELECT subscription_id, resource_group, provider, resource_name, status, cost,
    -- By way of text, so that a printed half such as 1.005 goes away from zero.
    CASE WHEN previous <> 0 THEN round(((cost - previous) / previous * 100)::VARCHAR::DECIMAL(38, 19), 2)::DOUBLE
        ELSE 0 END AS pct_change,
    currency, usage_ts, partition_date
FROM lagged
