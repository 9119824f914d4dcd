-- uses: resource_dimension, cost_fact
SELECT * FROM resource_dimension LEFT JOIN cost_fact USING (resource_key)
