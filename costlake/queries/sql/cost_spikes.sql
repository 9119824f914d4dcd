-- uses: day_costs
SELECT this.resource_id, this.usage_day, this.day_cost, count(*)::INT AS baseline_days,
    median(earlier.day_cost) AS baseline_cost
FROM day_costs AS this
JOIN day_costs AS earlier ON earlier.resource_id = this.resource_id
    AND earlier.usage_day BETWEEN this.usage_day - 14 AND this.usage_day - 1
GROUP BY this.resource_id, this.usage_day, this.day_cost
HAVING baseline_days >= 7 AND baseline_cost > 0 AND this.day_cost > 2 * baseline_cost
