-- uses: flatten_cost_response
SELECT flat.* REPLACE (strftime(polled_at, '%Y-%m-%dT%H:%M') AS usage_date)
FROM flatten_cost_response AS flat
JOIN classified_responses USING (poll_id)
