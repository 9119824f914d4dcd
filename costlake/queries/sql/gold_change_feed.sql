-- uses: (gold_history), (gold_after_ingest)
WITH both_sides AS (
    SELECT 'delete' AS change_type, * FROM gold_history
    UNION ALL
    SELECT 'insert', * FROM gold_after_ingest
), balanced AS (
    SELECT *, sum(CASE change_type WHEN 'insert' THEN 1 ELSE -1 END) OVER (
        PARTITION BY subscription_id, resource_group, provider, resource_name, status, cost, pct_change, currency,
            usage_ts, partition_date, trend, usage_epoch
    ) AS surplus
    FROM both_sides
)
SELECT * EXCLUDE (surplus) FROM balanced
QUALIFY bool_or(surplus != 0) OVER (PARTITION BY subscription_id, resource_group, resource_name, partition_date)
