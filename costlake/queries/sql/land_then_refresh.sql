-- uses: twice_refreshed_bronze as bronze_costs, resource_summary
SELECT * FROM resource_summary WHERE EXISTS (SELECT 1 FROM landable_messages)
