-- uses: timed_bronze
SELECT resource_id, resource_group, count(*) AS stored_rows, subscription_id, provider, resource_name
FROM timed_bronze
WHERE resource_id IS NOT NULL
GROUP BY ALL
