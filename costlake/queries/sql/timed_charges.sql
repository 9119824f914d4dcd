-- Each metered charge with a time of use, once.
SELECT DISTINCT charge_id, make_timestamp(epoch_us(used_at)) AS used_at,
    make_timestamp(epoch_us(reported_at)) AS reported_at,
    CASE WHEN isfinite(pre_tax_cost) THEN pre_tax_cost END AS cost, resource_group, resource_id, currency
FROM usage_charges
WHERE used_at IS NOT NULL
