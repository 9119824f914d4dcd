-- uses: decoded_messages
SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) AS period_start, count(*) AS messages,
    count(*) FILTER (WHERE NOT accepted) AS rejected, count(*) FILTER (WHERE delay > 300) AS late_messages,
    max(delay) AS max_delay_seconds, max(msg_offset) AS last_offset
FROM (
    SELECT *, CASE WHEN accepted THEN floor((epoch_us(arrived_at) - epoch_us(usage_ts)) / 1e6)::BIGINT END AS delay
    FROM decoded_messages
)
GROUP BY ALL
