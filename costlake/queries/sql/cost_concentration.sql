-- uses: day_costs
SELECT resource_id, total::DOUBLE AS total_cost, row_number() OVER dearest_first AS cost_rank,
    (sum(total) OVER dearest_first)::DOUBLE / (sum(total) OVER ())::DOUBLE AS cumulative_share,
    (sum(total) OVER dearest_first - total) * 5 < sum(total) OVER () * 4 AS is_major
FROM (SELECT resource_id, sum(exact_cost) AS total FROM day_costs GROUP BY ALL)
WHERE total > 0
WINDOW dearest_first AS (ORDER BY total DESC, resource_id)
