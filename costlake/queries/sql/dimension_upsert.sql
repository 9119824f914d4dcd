-- uses: resource_dimension
WITH paired AS (
    SELECT stored, fresh
    FROM stored_resources AS stored
    FULL JOIN resource_dimension AS fresh ON stored.resource_name IS NOT DISTINCT FROM fresh.resource_name
        AND stored.subscription_id IS NOT DISTINCT FROM fresh.subscription_id
        AND stored.resource_group IS NOT DISTINCT FROM fresh.resource_group
)
SELECT stored.resource_key, fresh.resource_name, fresh.subscription_id, fresh.resource_group, fresh.provider,
    fresh.status, fresh.currency, fresh.trend,
    CASE WHEN [stored.provider, stored.resource_status, stored.currency, stored.cost_trend]
        IS DISTINCT FROM [fresh.provider, fresh.status, fresh.currency, fresh.trend]
        THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM paired
WHERE stored.resource_key IS NOT NULL AND fresh.resource_key IS NOT NULL
UNION ALL
SELECT stored.resource_key, stored.resource_name, stored.subscription_id, stored.resource_group,
    stored.provider, 'Inativo', stored.currency, stored.cost_trend,
    CASE WHEN stored.resource_status = 'Inativo' THEN 'unchanged' ELSE 'updated' END
FROM paired
WHERE fresh.resource_key IS NULL
UNION ALL
SELECT (SELECT coalesce(max(resource_key), 0) FROM stored_resources)
        + row_number() OVER (ORDER BY fresh.resource_key),
    fresh.resource_name, fresh.subscription_id, fresh.resource_group, fresh.provider, fresh.status,
    fresh.currency, fresh.trend, 'inserted'
FROM paired
WHERE stored.resource_key IS NULL
