-- uses: consume_messages
WITH marked AS (
    SELECT *, usage_ts > lag(usage_ts) OVER (PARTITION BY resource_path ORDER BY usage_ts) + INTERVAL 60 MINUTE
        AS starts
    FROM (SELECT DISTINCT resource_path, usage_ts FROM consume_messages)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY resource_path ORDER BY usage_ts) AS number
    FROM marked
)
SELECT resource_path, min(usage_ts) AS first_ts, max(usage_ts) AS last_ts, count(*) AS polls,
    max(usage_ts) >= (SELECT max(usage_ts) FROM consume_messages) - INTERVAL 60 MINUTE AS is_open
FROM numbered
GROUP BY resource_path, number
