-- uses: decoded_messages
SELECT msg_offset, arrived_at, resource_path, resource_group, currency, cost, usage_ts
FROM decoded_messages
WHERE accepted
