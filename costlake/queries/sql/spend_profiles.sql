-- The share of each resource's spend in each quarter of the day.
-- uses: hourly_increments
SELECT subscription_id, resource_group, resource_name,
    sum(if(hour(hour_start) BETWEEN 0 AND 5, spend, 0)) / sum(spend) AS night_share,
    sum(if(hour(hour_start) BETWEEN 6 AND 11, spend, 0)) / sum(spend) AS morning_share,
    sum(if(hour(hour_start) BETWEEN 12 AND 17, spend, 0)) / sum(spend) AS afternoon_share,
    sum(if(hour(hour_start) BETWEEN 18 AND 23, spend, 0)) / sum(spend) AS evening_share
FROM (SELECT *, greatest(rise, 0) AS spend FROM hourly_increments)
GROUP BY subscription_id, resource_group, resource_name
HAVING count(*) >= 24 AND sum(spend) > 0
