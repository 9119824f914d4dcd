-- uses: consume_messages
WITH sightings AS (
    SELECT regexp_extract(resource_path, '/subscriptions/([^/]+)/resourcegroups', 1) AS subscription_id,
        resource_group, regexp_extract(resource_path, '/([^/]+)$', 1) AS resource_name,
        msg_offset AS first_offset, usage_ts, cost
    FROM consume_messages
)
SELECT * FROM sightings AS seen
WHERE NOT EXISTS (
    SELECT 1 FROM stored_resources AS stored
    WHERE stored.resource_name = seen.resource_name AND stored.subscription_id = seen.subscription_id
        AND stored.resource_group IS NOT DISTINCT FROM seen.resource_group)
QUALIFY first_offset = min(first_offset) OVER (PARTITION BY subscription_id, resource_group, resource_name)
