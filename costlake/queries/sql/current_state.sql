-- uses: gold_history
SELECT subscription_id, resource_group, resource_name, provider, status, currency, trend, usage_ts, cost
FROM gold_history
QUALIFY row_number() OVER (
    PARTITION BY subscription_id, resource_group, resource_name
    ORDER BY usage_ts DESC, cost DESC NULLS LAST, provider DESC, currency DESC NULLS LAST, trend DESC
) = 1
