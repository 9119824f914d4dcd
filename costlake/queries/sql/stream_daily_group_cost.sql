-- uses: consume_messages
SELECT usage_ts::DATE AS usage_day, resource_group, count(*) AS resources, sum(cost) AS total_cost
FROM (
    SELECT * FROM consume_messages
    QUALIFY row_number() OVER (PARTITION BY resource_path, usage_ts::DATE ORDER BY usage_ts DESC, msg_offset DESC) = 1
)
GROUP BY ALL
