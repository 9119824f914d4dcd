-- uses: timed_bronze
SELECT DISTINCT pre_tax_cost, usage_date, resource_group, resource_id, currency, data_ref, finding,
    finding IN ('bad_time', 'no_path') AS is_fatal
FROM (
    SELECT *, unnest([
        CASE WHEN usage_ts IS NULL THEN 'bad_time' END,
        CASE WHEN resource_id IS NULL THEN 'no_path' END,
        CASE WHEN '' IN (subscription_id, provider, resource_name) THEN 'odd_path' END,
        CASE WHEN cost IS NULL THEN 'no_cost' END,
        CASE WHEN coalesce(resource_group, '') = '' THEN 'no_group' END,
        CASE WHEN coalesce(currency, '') = '' THEN 'no_currency' END
    ]) AS finding
    FROM timed_bronze
)
WHERE finding IS NOT NULL
