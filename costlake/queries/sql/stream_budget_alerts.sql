-- uses: consume_messages, dated_exports
WITH readings AS (
    SELECT regexp_extract(resource_path, '/subscriptions/([^/]+)/resourcegroups', 1) AS subscription_id, currency,
        usage_ts::DATE AS usage_day, resource_path, usage_ts, arg_max(cost, msg_offset) AS cost
    FROM consume_messages
    WHERE cost IS NOT NULL
    GROUP BY ALL
), latest AS (
    SELECT now.subscription_id, now.currency, now.usage_day, now.usage_ts, earlier.resource_path,
        arg_max(earlier.cost, earlier.usage_ts) AS cost
    FROM (SELECT DISTINCT subscription_id, currency, usage_day, usage_ts FROM readings) AS now
    JOIN readings AS earlier ON earlier.subscription_id = now.subscription_id AND earlier.usage_day = now.usage_day
        AND earlier.currency IS NOT DISTINCT FROM now.currency AND earlier.usage_ts <= now.usage_ts
    GROUP BY ALL
), spends AS (
    SELECT *, (
        SELECT nullif(greatest(1.2 * sum(pre_tax_cost) / 14, 0), 0)
        FROM dated_exports AS bill
        WHERE coalesce(regexp_extract(resource_id, '/subscriptions/([^/]+)/resourcegroups', 1), '') = subscription_id
            AND bill.currency IS NOT DISTINCT FROM account.currency AND isfinite(pre_tax_cost)
            AND account.usage_day - bill.usage_day BETWEEN 1 AND 14
    ) AS daily_limit
    FROM (SELECT subscription_id, currency, usage_day, usage_ts, sum(cost) AS spend FROM latest GROUP BY ALL) AS account
)
SELECT subscription_id, currency, usage_day, arg_max(spend, usage_ts) AS day_spend, daily_limit,
    min(usage_ts) FILTER (spend > daily_limit) AS alert_ts,
    arg_min(spend, usage_ts) FILTER (spend > daily_limit) AS alert_spend
FROM spends
GROUP BY ALL
