-- Each resource with the number, last time and total of its facts; only the last fact of a day adds to it.
-- uses: resource_dimension, cost_fact
SELECT resource_key, resource_name, subscription_id, resource_group, provider, status, currency, trend,
    count(*) AS fact_rows, max(usage_ts) AS last_usage_ts, sum(cost) FILTER (WHERE from_end = 1) AS total_cost
FROM resource_dimension
JOIN (
    SELECT *, row_number() OVER (
        PARTITION BY resource_key, usage_ts::DATE ORDER BY usage_ts DESC, cost DESC NULLS LAST) AS from_end
    FROM cost_fact
) USING (resource_key)
GROUP BY ALL
