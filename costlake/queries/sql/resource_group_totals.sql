-- uses: resource_summary
SELECT resource_group, sum(total_cost) AS total_cost FROM resource_summary GROUP BY ALL
