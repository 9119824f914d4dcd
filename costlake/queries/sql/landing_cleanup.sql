SELECT object_name, make_timestamp(epoch_us(modified_at)) AS modified_at, size_bytes
FROM landing_files
WHERE object_name LIKE 'inbound/%' AND object_name LIKE '%.json'
    AND epoch_us(modified_at) < (SELECT epoch_us(max(modified_at)) - 3600000000 FROM landing_files)
