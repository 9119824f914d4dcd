-- uses: typed_snapshots
WITH deliveries AS (
    SELECT DISTINCT subscription_id, resource_group, resource_name,
        time_bucket(INTERVAL 5 MINUTE, usage_ts) AS poll
    FROM typed_snapshots
), lives AS (
    SELECT min(poll) AS first_poll, max(poll) AS last_poll
    FROM deliveries
    GROUP BY subscription_id, resource_group, resource_name
), counted AS (
    SELECT poll_ts, (SELECT count(*) FROM lives WHERE poll_ts BETWEEN first_poll AND last_poll) AS expected,
        (SELECT count(*) FROM deliveries WHERE poll = poll_ts) AS delivered
    FROM (SELECT unnest(generate_series(min(poll), max(poll), INTERVAL 5 MINUTE)) AS poll_ts FROM deliveries)
)
SELECT *, delivered / nullif(expected, 0) AS completeness FROM counted
