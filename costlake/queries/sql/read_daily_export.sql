WITH parsed AS (
    SELECT export_file, CASE WHEN json_valid(line_text) THEN line_text END AS record,
        try_cast(record ->> 'PreTaxCost' AS DOUBLE) AS amount, record ->> 'UsageDate' AS usage_date
    FROM export_lines
)
SELECT DISTINCT record ->> '/_id/$oid' AS export_id, export_file,
    CASE WHEN regexp_full_match(usage_date, '\d{8}') THEN try_strptime(usage_date, '%Y%m%d') END AS usage_ts,
    CASE WHEN isfinite(amount) THEN amount END AS cost, record ->> 'ResourceGroup' AS resource_group,
    record ->> 'ResourceId' AS resource_path, record ->> 'Currency' AS currency
FROM parsed
WHERE json_type(record) = 'OBJECT'
