-- uses: classified_responses
WITH flat AS (
    SELECT poll_id, list_reverse(names) AS backwards, len(names) AS width, unnest(cost_rows) AS cells,
        generate_subscripts(cost_rows, 1) - 1 AS row_index
    FROM classified_responses
    WHERE outcome = 'ok'
), named AS (
    SELECT poll_id, row_index::INT AS row_index,
        try_cast(cells ->> (width - list_position(backwards, 'PreTaxCost')) AS DOUBLE) AS pre_tax_cost,
        cells ->> (width - list_position(backwards, 'UsageDate')) AS usage_date,
        cells ->> (width - list_position(backwards, 'ResourceGroup')) AS resource_group,
        cells ->> (width - list_position(backwards, 'ResourceId')) AS resource_id,
        cells ->> (width - list_position(backwards, 'Currency')) AS currency
    FROM flat
    WHERE json_type(cells) = 'ARRAY'
)
SELECT * REPLACE (CASE WHEN isfinite(pre_tax_cost) THEN pre_tax_cost END AS pre_tax_cost) FROM named
