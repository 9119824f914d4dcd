-- uses: lookback_window
SELECT poll_minute, charge.used_at::DATE AS usage_day, resource_group, resource_id, currency, count(*) AS charges,
    sum(charge.cost) AS cost
FROM lookback_window JOIN timed_charges AS charge USING (charge_id)
GROUP BY ALL
