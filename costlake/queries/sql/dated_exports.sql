-- The distinct lines of the billing files that have a real date.
SELECT DISTINCT *, try_strptime(usage_date::VARCHAR, '%Y%m%d')::DATE AS usage_day
FROM daily_exports
WHERE usage_date BETWEEN 10000000 AND 99999999 AND usage_day IS NOT NULL
