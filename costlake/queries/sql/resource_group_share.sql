-- uses: resource_group_totals
SELECT *, total_cost / nullif(sum(total_cost) OVER (), 0) AS share FROM resource_group_totals
