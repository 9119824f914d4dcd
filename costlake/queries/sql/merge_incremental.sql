-- uses: read_landing
SELECT *, (SELECT strftime(make_timestamp(epoch_us(max(modified_at))), '%Y-%m-%d') FROM landing_files) AS data_ref
FROM (
    SELECT pre_tax_cost, usage_date, resource_group, resource_id, currency FROM read_landing
    EXCEPT
    SELECT pre_tax_cost, usage_date, resource_group, resource_id, currency FROM bronze_costs
)
