-- uses: landed_lines
SELECT * EXCLUDE (is_record)
FROM landed_lines
WHERE is_record AND regexp_full_match(object_name, 'inbound/[^/_.][^/]*\.json')
