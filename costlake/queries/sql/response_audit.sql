-- uses: classified_responses
SELECT subscription_id, outcome, count(*) AS responses,
    sum(if(outcome = 'ok', len(cost_rows), 0))::BIGINT AS cost_rows, max(polled_at) AS last_polled_at
FROM classified_responses
GROUP BY ALL
