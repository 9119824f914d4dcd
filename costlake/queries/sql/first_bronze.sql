-- Bronze after a first load: the last published message of each path and minute.
-- uses: publish_cost_messages
SELECT pre_tax_cost, usage_date, resource_group, resource_id, currency, '2000-01-01' AS data_ref
FROM publish_cost_messages
WHERE resource_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY resource_id, usage_date ORDER BY poll_id DESC, row_index DESC) = 1
