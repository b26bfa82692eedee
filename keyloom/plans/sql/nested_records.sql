SELECT DISTINCT * FROM nest_records WHERE a IS NOT NULL
