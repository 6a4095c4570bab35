WITH r AS (
  SELECT *, dense_rank() OVER (PARTITION BY coin_key, currency_key, interval_key
                               ORDER BY open_time_utc DESC) AS recency
  FROM warehouse_candles WHERE open_time_utc IS NOT NULL
)
SELECT candle_id, coin_key, currency_key, interval_key, open_time_utc, close_price, volume,
       recency::INT AS recency
FROM r WHERE recency <= 24
