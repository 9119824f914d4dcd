-- uses: consume_messages
SELECT DISTINCT resource_path, resource_group, currency, cost, usage_ts FROM consume_messages
