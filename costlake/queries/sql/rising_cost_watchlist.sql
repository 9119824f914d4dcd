-- uses: gold_history
WITH latest AS (
    SELECT * FROM gold_history
    WHERE status = 'Ativo'
    QUALIFY row_number() OVER (
        PARTITION BY subscription_id, resource_group, resource_name
        ORDER BY usage_ts DESC, cost DESC NULLS LAST, pct_change DESC NULLS LAST, partition_date DESC NULLS LAST
    ) = 1
), shared AS (
    SELECT *, cost / nullif(sum(cost) OVER (PARTITION BY subscription_id), 0) AS subscription_share FROM latest
)
SELECT subscription_id, resource_group, resource_name, cost, pct_change, forecast_cost, subscription_share,
    row_number() OVER (PARTITION BY subscription_id ORDER BY cost DESC, resource_name, resource_group NULLS FIRST)
        AS watch_rank
FROM shared
WHERE trend = 'Subindo'
