-- uses: resource_summary
SELECT resource_group, count(*) AS resources, count(*) FILTER (WHERE status = 'Inativo') AS vanished_resources,
    sum(total_cost) AS total_cost
FROM resource_summary
GROUP BY resource_group
HAVING vanished_resources > 0
