-- uses: bronze_ingest as bronze_costs, gold_history
SELECT * FROM gold_history
