-- uses: dated_exports, timed_bronze
SELECT sum(pre_tax_cost) AS pre_tax_cost, strftime(usage_day, '%Y-%m-%dT00:00') AS usage_date, resource_group,
    resource_id, currency, strftime(usage_day, '%Y-%m-%d') AS data_ref
FROM dated_exports AS billed
WHERE isfinite(pre_tax_cost) AND resource_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM timed_bronze AS polled
    WHERE polled.resource_id = billed.resource_id AND polled.usage_ts::DATE = billed.usage_day)
GROUP BY usage_day, resource_group, resource_id, currency
