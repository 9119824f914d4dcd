-- uses: resource_group_totals, resource_totals, cost_by_date, resource_information
SELECT 'resource_dimension' AS object_name, 'table' AS object_kind, count(*) AS row_count,
    NULL::DOUBLE AS cost_sum
FROM resource_dimension
UNION ALL SELECT 'cost_fact', 'table', count(*), sum(cost) FROM cost_fact
UNION ALL SELECT 'resource_group_totals', 'view', count(*), sum(total_cost) FROM resource_group_totals
UNION ALL SELECT 'resource_totals', 'view', count(*), sum(total_cost) FROM resource_totals
UNION ALL SELECT 'cost_by_date', 'view', count(*), sum(total_cost) FROM cost_by_date
UNION ALL SELECT 'resource_information', 'view', count(*), NULL FROM resource_information
