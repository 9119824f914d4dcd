-- Bronze after two refreshes from the landing area: before the last day of the topic, and at its end.
-- uses: landable_messages
WITH messages AS (
    SELECT *, (SELECT make_timestamp(epoch_us(max(arrived_at)))::DATE FROM cost_messages) AS last_day
    FROM landable_messages JOIN (SELECT msg_offset, arrived_at FROM cost_messages) USING (msg_offset)
), loaded AS (
    SELECT *, last_day - 1 AS run_date FROM messages WHERE make_timestamp(epoch_us(arrived_at)) < last_day
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY resource_id, usage_date)
    UNION ALL
    SELECT *, last_day FROM messages QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY resource_id, usage_date)
), added AS (
    SELECT pre_tax_cost, usage_date, resource_group, resource_id, currency, min(run_date)::VARCHAR AS data_ref
    FROM loaded
    GROUP BY ALL
)
SELECT * FROM bronze_costs
UNION ALL
SELECT * FROM added ANTI JOIN bronze_costs AS stored
    ON (added.pre_tax_cost, added.usage_date, added.resource_group, added.resource_id, added.currency)
    IS NOT DISTINCT FROM (stored.pre_tax_cost, stored.usage_date, stored.resource_group, stored.resource_id, stored.currency)
