WITH f AS (SELECT * FROM warehouse_candles a WHERE NOT EXISTS (
    SELECT 1 FROM warehouse_candles b
    WHERE b.coin_key = a.coin_key AND b.currency_key = a.currency_key
      AND b.interval_key = a.interval_key AND b.open_time_utc = a.open_time_utc
      AND b.candle_id > a.candle_id)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY coin_key, currency_key
                               ORDER BY open_time_utc DESC, interval_key ASC NULLS LAST) AS rn
  FROM f WHERE coin_key IS NOT NULL AND currency_key IS NOT NULL AND open_time_utc IS NOT NULL
)
SELECT r.coin_key, r.currency_key, c.coin_code, u.currency_code, r.open_time_utc, r.close_price, r.volume
FROM r LEFT JOIN warehouse_coins c ON c.coin_key = r.coin_key
LEFT JOIN warehouse_currencies u ON u.currency_key = r.currency_key
WHERE rn = 1
