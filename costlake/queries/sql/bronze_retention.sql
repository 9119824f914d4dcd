-- uses: timed_bronze
SELECT CASE WHEN valid_ts::DATE <= (max(valid_ts) OVER ())::DATE - 3
        AND valid_ts < max(valid_ts) OVER (PARTITION BY subscription_id, resource_group, resource_name, valid_ts::DATE)
    THEN 'archive' ELSE 'bronze' END AS stored_in,
    pre_tax_cost, usage_date, resource_group, resource_id, currency, data_ref
FROM (SELECT *, CASE WHEN resource_id IS NOT NULL THEN usage_ts END AS valid_ts FROM timed_bronze)
