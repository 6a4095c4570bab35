WITH s AS (SELECT try_strptime(extracted_at_utc, '%Y-%m-%dT%H:%M:%SZ') AS extracted_at_utc, coin_id, symbol, name,
         vs_currency, try_strptime(open_time, '%Y-%m-%dT%H:%M:%SZ') AS open_time,
         try_strptime(close_time, '%Y-%m-%dT%H:%M:%SZ') AS close_time,
         open_price::DECIMAL(38,8) AS open_price, high_price::DECIMAL(38,8) AS high_price,
         low_price::DECIMAL(38,8) AS low_price, close_price::DECIMAL(38,8) AS close_price,
         volume::DECIMAL(38,8) AS volume, quote_asset_volume::DECIMAL(38,8) AS quote_asset_volume,
         number_of_trades
  FROM (SELECT * FROM tidy_batches WHERE batch_file = (
    SELECT batch_file FROM tidy_batches ORDER BY batch_modified_at DESC, batch_file DESC LIMIT 1))),
d AS (SELECT * FROM warehouse_candles a WHERE NOT EXISTS (
    SELECT 1 FROM warehouse_candles b
    WHERE b.coin_key = a.coin_key AND b.currency_key = a.currency_key
      AND b.interval_key = a.interval_key AND b.open_time_utc = a.open_time_utc
      AND b.candle_id > a.candle_id)),
f AS (
  SELECT d.*, c.coin_code, u.currency_code FROM d
  JOIN warehouse_coins c ON c.coin_key = d.coin_key
  JOIN warehouse_currencies u ON u.currency_key = d.currency_key
  JOIN warehouse_intervals i ON i.interval_key = d.interval_key AND i.interval_name = '1h'
),
b AS (
  SELECT coin_id AS coin_code, vs_currency AS currency_code, open_time AS open_time_utc,
         close_time AS close_time_utc, open_price, high_price, low_price, close_price, volume,
         quote_asset_volume, number_of_trades::INT AS number_of_trades
  FROM s WHERE coin_id IS NOT NULL AND vs_currency IS NOT NULL AND open_time IS NOT NULL AND close_time IS NOT NULL
),
j AS (
  SELECT b.coin_code, b.currency_code, b.open_time_utc, f.candle_id IS NOT NULL AS matched,
         list_filter([
           CASE WHEN f.close_time_utc IS DISTINCT FROM b.close_time_utc THEN 'close_time_utc' END,
           CASE WHEN f.open_price IS DISTINCT FROM b.open_price THEN 'open_price' END,
           CASE WHEN f.high_price IS DISTINCT FROM b.high_price THEN 'high_price' END,
           CASE WHEN f.low_price IS DISTINCT FROM b.low_price THEN 'low_price' END,
           CASE WHEN f.close_price IS DISTINCT FROM b.close_price THEN 'close_price' END,
           CASE WHEN f.volume IS DISTINCT FROM b.volume THEN 'volume' END,
           CASE WHEN f.quote_asset_volume IS DISTINCT FROM b.quote_asset_volume THEN 'quote_asset_volume' END,
           CASE WHEN f.number_of_trades IS DISTINCT FROM b.number_of_trades THEN 'number_of_trades' END],
           lambda x: x IS NOT NULL) AS changed_columns
  FROM b LEFT JOIN f ON f.coin_code = b.coin_code AND f.currency_code = b.currency_code
    AND f.open_time_utc = b.open_time_utc
)
SELECT coin_code, currency_code, open_time_utc, changed_columns FROM j
WHERE matched AND len(changed_columns) > 0
