-- Each response with its column names, its rows and how it ended.
SELECT poll_id, subscription_id, make_timestamp(epoch_us(polled_at)) AS polled_at,
    [json_extract_string(entry, '$.name') FOR entry IN json_extract(body, '$.properties.columns[*]')] AS names,
    json_extract(body, '$.properties.rows[*]') AS cost_rows,
    CASE WHEN http_status IS NULL THEN 'no_reply' WHEN http_status >= 400 THEN 'http_error'
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN json_type(body, '$.properties.columns') IS DISTINCT FROM 'ARRAY'
            OR json_type(body, '$.properties.rows') IS DISTINCT FROM 'ARRAY' THEN 'bad_shape'
        WHEN NOT list_contains(names, 'UsageDate') THEN 'no_usage_date'
        WHEN len(cost_rows) = 0 THEN 'empty' ELSE 'ok' END AS outcome
FROM (SELECT *, CASE WHEN json_valid(response_body) THEN response_body END AS body FROM cost_responses)
