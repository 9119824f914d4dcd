-- uses: consume_messages
WITH latest AS (
    SELECT resource_path, usage_ts AS last_ts, cost,
        lag(cost) OVER (PARTITION BY resource_path ORDER BY usage_ts) AS previous_cost
    FROM (SELECT resource_path, usage_ts, last(cost ORDER BY msg_offset) AS cost FROM consume_messages GROUP BY ALL)
    QUALIFY usage_ts = max(usage_ts) OVER (PARTITION BY resource_path)
)
SELECT *,
    CASE WHEN previous_cost <> 0
        THEN round(((cost - previous_cost) / previous_cost * 100)::VARCHAR::DECIMAL(38, 19), 2)::DOUBLE
        ELSE 0 END AS pct_change,
    CASE WHEN pct_change > 0 THEN 'Subindo' WHEN pct_change < 0 THEN 'Descendo' ELSE 'Estável' END AS trend,
    CASE WHEN last_ts = max(last_ts) OVER () THEN 'Ativo' ELSE 'Inativo' END AS status
FROM latest
