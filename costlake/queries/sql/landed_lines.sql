-- Each non-blank line of the landing files, with the record that it holds, if any.
WITH lines AS (
    SELECT object_name, unnest(regexp_split_to_array(file_text, '[\r\n]')) AS line FROM landing_files
), parsed AS (
    SELECT object_name, CASE WHEN json_valid(line) THEN line END AS record,
        try_cast(record ->> 'PreTaxCost' AS DOUBLE) AS amount
    FROM lines
    WHERE regexp_matches(line, '\S')
)
SELECT object_name, json_type(record) IS NOT DISTINCT FROM 'OBJECT' AS is_record,
    CASE WHEN isfinite(amount) THEN amount END AS pre_tax_cost, record ->> 'UsageDate' AS usage_date,
    record ->> 'ResourceGroup' AS resource_group, record ->> 'ResourceId' AS resource_id,
    record ->> 'Currency' AS currency
FROM parsed
