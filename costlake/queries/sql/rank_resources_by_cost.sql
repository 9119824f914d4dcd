-- Totals are added as decimals here, since float noise must not decide between equal ones.
-- uses: silver_history
SELECT row_number() OVER (ORDER BY total DESC NULLS LAST, resource_name) AS cost_rank, resource_name,
    total::DOUBLE AS total_cost
FROM (
    SELECT resource_name, sum(cost::VARCHAR::DECIMAL(38, 22)) AS total
    FROM (
        SELECT * FROM silver_history
        QUALIFY row_number() OVER (
            PARTITION BY subscription_id, resource_group, resource_name, usage_ts::DATE
            ORDER BY usage_ts DESC, cost DESC NULLS LAST
        ) = 1
    )
    GROUP BY ALL
)
