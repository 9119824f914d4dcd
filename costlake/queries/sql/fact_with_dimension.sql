-- uses: lookup_resource_key
SELECT resource_key, cost, usage_ts, resource_name, subscription_id, resource_group, provider,
    resource_status AS status, currency, cost_trend AS trend
FROM lookup_resource_key LEFT JOIN stored_resources USING (resource_key)
