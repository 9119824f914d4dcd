-- uses: typed_snapshots, daily_close
SELECT usage_day, last_poll_ts,
    (SELECT coalesce(sum(cost), 0) FROM typed_snapshots WHERE usage_ts = last_poll_ts) AS last_poll_cost,
    coalesce(sum(cost), 0) AS closes_cost,
    count(*) FILTER (WHERE close_ts < last_poll_ts) AS missed_resources,
    coalesce(sum(cost) FILTER (WHERE close_ts < last_poll_ts), 0) AS missed_cost
FROM (SELECT *, max(close_ts) OVER (PARTITION BY usage_day) AS last_poll_ts FROM daily_close)
GROUP BY usage_day, last_poll_ts
