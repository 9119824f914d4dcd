-- uses: first_bronze as bronze_costs, resource_summary
SELECT resource_group, count(*) AS resources, count(*) FILTER (WHERE status = 'Ativo') AS active_resources,
    sum(fact_rows)::BIGINT AS fact_rows, sum(total_cost) AS total_cost
FROM resource_summary
GROUP BY ALL
