-- uses: typed_snapshots
SELECT subscription_id, resource_group, resource_name, count(*) AS snapshots, min(usage_ts) AS first_ts,
    max(usage_ts) AS last_ts, count(DISTINCT usage_ts::DATE) AS days_seen,
    nullif(max(gap), 0) AS longest_gap_minutes,
    max(usage_ts) = (SELECT max(usage_ts) FROM typed_snapshots) AS is_active
FROM (
    SELECT *, date_diff('minute', lag(usage_ts) OVER (
        PARTITION BY subscription_id, resource_group, resource_name ORDER BY usage_ts), usage_ts) AS gap
    FROM typed_snapshots
)
GROUP BY subscription_id, resource_group, resource_name
