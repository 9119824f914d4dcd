-- uses: daily_close
SELECT resource_group, usage_day,
    (row_number() OVER (
        PARTITION BY resource_group, usage_day ORDER BY cost DESC, resource_name, subscription_id))::INT AS cost_rank,
    subscription_id, resource_name, cost, sum(cost) OVER (PARTITION BY resource_group, usage_day) AS group_cost
FROM daily_close
WHERE cost IS NOT NULL
QUALIFY cost_rank <= 5
