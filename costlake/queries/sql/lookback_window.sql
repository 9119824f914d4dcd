-- uses: timed_charges
SELECT charge_id, used_at,
    strftime(date_trunc('minute', used_at) + to_minutes((5 - minute(used_at) % 5) % 5), '%Y-%m-%dT%H:%M')
        AS poll_minute,
    cost
FROM timed_charges
WHERE minute(used_at) % 5 IN (3, 4, 0)
