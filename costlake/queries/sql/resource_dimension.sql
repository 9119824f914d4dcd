-- uses: current_state
SELECT row_number() OVER (
        ORDER BY concat_ws('_', resource_name, subscription_id, resource_group), resource_name,
            subscription_id, resource_group NULLS FIRST
    ) AS resource_key,
    resource_name, subscription_id, resource_group, provider, status, currency, trend
FROM current_state
