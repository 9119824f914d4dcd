-- uses: merge_incremental
SELECT * FROM bronze_costs UNION SELECT * FROM merge_incremental
