SELECT * FROM bronze_costs WHERE data_ref = (SELECT max(data_ref) FROM bronze_costs)
