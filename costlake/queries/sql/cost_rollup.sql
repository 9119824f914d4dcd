-- uses: daily_close
SELECT (3 - grouping(subscription_id) - grouping(resource_group) - grouping(provider))::INT AS depth, currency,
    subscription_id, resource_group, provider, count(*) AS closes, count(DISTINCT resource) AS resources,
    sum(cost) AS total_cost
FROM (SELECT *, [subscription_id, resource_group, resource_name] AS resource FROM daily_close)
GROUP BY currency, ROLLUP (subscription_id, resource_group, provider)
