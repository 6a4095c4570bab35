WITH f AS (SELECT * FROM warehouse_candles a WHERE NOT EXISTS (
    SELECT 1 FROM warehouse_candles b
    WHERE b.coin_key = a.coin_key AND b.currency_key = a.currency_key
      AND b.interval_key = a.interval_key AND b.open_time_utc = a.open_time_utc
      AND b.candle_id > a.candle_id)),
r AS (SELECT coin_key, currency_key, interval_key, open_time_utc, close_price FROM f
      WHERE coin_key IS NOT NULL AND currency_key IS NOT NULL AND interval_key IS NOT NULL
        AND open_time_utc IS NOT NULL AND close_price IS NOT NULL)
SELECT a.coin_key, a.currency_key, a.interval_key, a.open_time_utc,
       a.close_price::DOUBLE / p.close_price::DOUBLE - 1 AS simple_return
FROM r a JOIN r p ON p.coin_key = a.coin_key AND p.currency_key = a.currency_key
  AND p.interval_key = a.interval_key AND p.open_time_utc + INTERVAL 1 HOUR = a.open_time_utc
WHERE p.close_price <> 0
