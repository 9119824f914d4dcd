-- uses: resource_dimension
SELECT subscription_id, resource_group, resource_name, resource_key FROM resource_dimension
