-- uses: hourly_increments
SELECT resource_group, hour_start, count(*) AS resources, sum(rise) AS spend FROM hourly_increments GROUP BY ALL
