-- Each message of the cost topic with the fields of its record, and whether it is a valid snapshot.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS record,
        try_cast(record ->> 'PreTaxCost' AS DOUBLE) AS amount, record ->> 'UsageDate' AS usage_date,
        try_strptime(usage_date, '%Y-%m-%dT%H:%M') AS moment
    FROM cost_messages
)
SELECT msg_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at, record ->> 'ResourceId' AS resource_path,
    record ->> 'ResourceGroup' AS resource_group, record ->> 'Currency' AS currency,
    CASE WHEN isfinite(amount) THEN amount END AS cost, usage_date,
    CASE WHEN strftime(moment, '%Y-%m-%dT%H:%M') = usage_date AND length(usage_date) = 16 THEN moment END
        AS usage_ts,
    resource_path IS NOT NULL AND usage_ts IS NOT NULL AS accepted
FROM parsed
