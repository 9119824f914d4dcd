SELECT pre_tax_cost, usage_date, resource_group, resource_id, currency, min(data_ref) AS data_ref
FROM bronze_costs
GROUP BY ALL
