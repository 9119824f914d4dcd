-- uses: typed_snapshots
WITH ranked AS (
    SELECT *, usage_ts::DATE AS usage_day,
        dense_rank() OVER (ORDER BY usage_ts, cost NULLS FIRST) AS height
    FROM typed_snapshots
), loads AS (
    SELECT subscription_id, resource_group, resource_name, usage_day, partition_date, max(height) AS height,
        max(usage_ts) AS close_ts, last(cost ORDER BY height) AS cost
    FROM ranked
    GROUP BY ALL
), writes AS (
    SELECT * FROM loads
    QUALIFY height > coalesce(max(height) OVER (
        PARTITION BY subscription_id, resource_group, resource_name, usage_day
        ORDER BY partition_date NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
)
SELECT subscription_id, resource_group, resource_name, usage_day, max(close_ts) AS close_ts,
    last(cost ORDER BY height) AS cost, first(partition_date ORDER BY height) AS first_partition,
    last(partition_date ORDER BY height) AS last_partition, count(*) - 1 AS revisions
FROM writes
GROUP BY ALL
