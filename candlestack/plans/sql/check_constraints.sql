WITH fk AS (
  SELECT 'coin_key' AS col, candle_id FROM warehouse_candles f
  WHERE coin_key IS NOT NULL AND coin_key NOT IN (SELECT coin_key FROM warehouse_coins WHERE coin_key IS NOT NULL)
  UNION ALL
  SELECT 'currency_key', candle_id FROM warehouse_candles f
  WHERE currency_key IS NOT NULL
    AND currency_key NOT IN (SELECT currency_key FROM warehouse_currencies WHERE currency_key IS NOT NULL)
  UNION ALL
  SELECT 'interval_key', candle_id FROM warehouse_candles f
  WHERE interval_key IS NOT NULL
    AND interval_key NOT IN (SELECT interval_key FROM warehouse_intervals WHERE interval_key IS NOT NULL)
  UNION ALL
  SELECT 'open_time_utc', candle_id FROM warehouse_candles f
  WHERE open_time_utc IS NOT NULL AND open_time_utc NOT IN (SELECT ts_utc FROM warehouse_times WHERE ts_utc IS NOT NULL)
  UNION ALL
  SELECT 'close_time_utc', candle_id FROM warehouse_candles f
  WHERE close_time_utc IS NOT NULL AND close_time_utc NOT IN (SELECT ts_utc FROM warehouse_times WHERE ts_utc IS NOT NULL)
), fact_dup AS (
  SELECT candle_id FROM (
    SELECT candle_id, count(*) OVER (PARTITION BY coin_key, currency_key, interval_key, open_time_utc) AS n
    FROM warehouse_candles
    WHERE coin_key IS NOT NULL AND currency_key IS NOT NULL AND interval_key IS NOT NULL
      AND open_time_utc IS NOT NULL) WHERE n > 1
)
SELECT 'warehouse_candles' AS table_name, 'foreign_key' AS rule, col AS column_names,
       candle_id::VARCHAR AS row_ref FROM fk
UNION ALL
SELECT 'warehouse_candles', 'unique', 'coin_key,currency_key,interval_key,open_time_utc', candle_id::VARCHAR
FROM fact_dup
UNION ALL
SELECT 'warehouse_candles', 'primary_key', 'candle_id', candle_id::VARCHAR FROM warehouse_candles
WHERE candle_id IS NULL OR candle_id IN (SELECT candle_id FROM warehouse_candles GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'warehouse_coins', 'primary_key', 'coin_key', coin_key::VARCHAR FROM warehouse_coins
WHERE coin_key IS NULL OR coin_key IN (SELECT coin_key FROM warehouse_coins GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'warehouse_coins', 'unique', 'coin_code', coin_key::VARCHAR FROM warehouse_coins
WHERE coin_code IN (SELECT coin_code FROM warehouse_coins WHERE coin_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'warehouse_coins', 'not_null', c, coin_key::VARCHAR FROM (
  SELECT coin_key, unnest([CASE WHEN coin_code IS NULL THEN 'coin_code' END,
                           CASE WHEN symbol IS NULL THEN 'symbol' END,
                           CASE WHEN name IS NULL THEN 'name' END]) AS c FROM warehouse_coins) WHERE c IS NOT NULL
UNION ALL
SELECT 'warehouse_currencies', 'primary_key', 'currency_key', currency_key::VARCHAR FROM warehouse_currencies
WHERE currency_key IS NULL
   OR currency_key IN (SELECT currency_key FROM warehouse_currencies GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'warehouse_currencies', 'unique', 'currency_code', currency_key::VARCHAR FROM warehouse_currencies
WHERE currency_code IN (SELECT currency_code FROM warehouse_currencies WHERE currency_code IS NOT NULL
                        GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'warehouse_currencies', 'not_null', 'currency_code', currency_key::VARCHAR FROM warehouse_currencies
WHERE currency_code IS NULL
UNION ALL
SELECT 'warehouse_intervals', 'primary_key', 'interval_key', interval_key::VARCHAR FROM warehouse_intervals
WHERE interval_key IS NULL
   OR interval_key IN (SELECT interval_key FROM warehouse_intervals GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'warehouse_intervals', 'unique', 'interval_name', interval_key::VARCHAR FROM warehouse_intervals
WHERE interval_name IN (SELECT interval_name FROM warehouse_intervals WHERE interval_name IS NOT NULL
                        GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'warehouse_intervals', 'not_null', c, interval_key::VARCHAR FROM (
  SELECT interval_key, unnest([CASE WHEN interval_name IS NULL THEN 'interval_name' END,
                               CASE WHEN interval_seconds IS NULL THEN 'interval_seconds' END]) AS c
  FROM warehouse_intervals) WHERE c IS NOT NULL
UNION ALL
SELECT 'warehouse_times', 'primary_key', 'time_id', time_id::VARCHAR FROM warehouse_times
WHERE time_id IS NULL OR time_id IN (SELECT time_id FROM warehouse_times GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'warehouse_times', 'unique', 'ts_utc', time_id::VARCHAR FROM warehouse_times
WHERE ts_utc IN (SELECT ts_utc FROM warehouse_times WHERE ts_utc IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'warehouse_times', 'not_null', c, time_id::VARCHAR FROM (
  SELECT time_id, unnest([CASE WHEN ts_utc IS NULL THEN 'ts_utc' END, CASE WHEN date IS NULL THEN 'date' END,
                          CASE WHEN year IS NULL THEN 'year' END, CASE WHEN month IS NULL THEN 'month' END,
                          CASE WHEN day IS NULL THEN 'day' END, CASE WHEN hour IS NULL THEN 'hour' END,
                          CASE WHEN day_of_week IS NULL THEN 'day_of_week' END,
                          CASE WHEN week_of_year IS NULL THEN 'week_of_year' END]) AS c
  FROM warehouse_times) WHERE c IS NOT NULL
