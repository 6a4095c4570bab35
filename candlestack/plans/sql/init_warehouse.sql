SELECT 'dim_coin' AS table_name, (SELECT count(*) FROM warehouse_coins)::BIGINT AS row_count
UNION ALL SELECT 'dim_currency', (SELECT count(*) FROM warehouse_currencies)::BIGINT
UNION ALL SELECT 'dim_interval', (SELECT count(*) FROM warehouse_intervals)::BIGINT
UNION ALL SELECT 'dim_time', (SELECT count(*) FROM warehouse_times)::BIGINT
UNION ALL SELECT 'fact_candle', (SELECT count(*) FROM warehouse_candles)::BIGINT
