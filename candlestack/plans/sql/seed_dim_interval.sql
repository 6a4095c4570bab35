SELECT interval_key, interval_name, interval_seconds FROM warehouse_intervals
UNION ALL
SELECT COALESCE((SELECT max(interval_key) FROM warehouse_intervals), 0) + 1, '1h', 3600
WHERE NOT EXISTS (SELECT 1 FROM warehouse_intervals WHERE interval_name = '1h')
