-- Every bronze row with its usage minute, null unless the text is exactly a real minute, and its finite cost.
SELECT *,
    CASE WHEN strftime(try_strptime(usage_date, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = usage_date
        AND length(usage_date) = 16 THEN try_strptime(usage_date, '%Y-%m-%dT%H:%M') END AS usage_ts,
    CASE WHEN isfinite(pre_tax_cost) THEN pre_tax_cost END AS cost,
    regexp_extract(resource_id, '/subscriptions/([^/]+)/resourcegroups', 1) AS subscription_id,
    regexp_extract(resource_id, '/providers/([^/]+)/', 1) AS provider,
    regexp_extract(resource_id, '/([^/]+)$', 1) AS resource_name
FROM bronze_costs
