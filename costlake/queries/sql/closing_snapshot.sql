-- uses: cost_fact
SELECT * FROM cost_fact QUALIFY usage_ts = max(usage_ts) OVER (PARTITION BY usage_ts::DATE)
