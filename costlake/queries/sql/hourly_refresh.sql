-- uses: bronze_ingest as bronze_costs, resource_summary
SELECT * FROM resource_summary
WHERE EXISTS (SELECT 1 FROM landing_files WHERE regexp_full_match(object_name, 'inbound/[^/_.][^/]*\.json'))
