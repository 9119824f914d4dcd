-- The messages that can be given an object name.
-- uses: decoded_messages
SELECT 'inbound/' || string_split(resource_path, '/')[-1] || '_' || regexp_replace(usage_date, '[-T:]', '_', 'g')
        || '.json' AS object_name,
    msg_offset, cost AS pre_tax_cost, usage_date, resource_group, resource_path AS resource_id, currency
FROM decoded_messages
WHERE resource_path IS NOT NULL AND usage_date IS NOT NULL
