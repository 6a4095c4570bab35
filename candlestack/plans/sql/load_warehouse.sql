WITH s AS (SELECT try_strptime(extracted_at_utc, '%Y-%m-%dT%H:%M:%SZ') AS extracted_at_utc, coin_id, symbol, name,
         vs_currency, try_strptime(open_time, '%Y-%m-%dT%H:%M:%SZ') AS open_time,
         try_strptime(close_time, '%Y-%m-%dT%H:%M:%SZ') AS close_time,
         open_price::DECIMAL(38,8) AS open_price, high_price::DECIMAL(38,8) AS high_price,
         low_price::DECIMAL(38,8) AS low_price, close_price::DECIMAL(38,8) AS close_price,
         volume::DECIMAL(38,8) AS volume, quote_asset_volume::DECIMAL(38,8) AS quote_asset_volume,
         number_of_trades
  FROM (SELECT * FROM tidy_batches WHERE batch_file = (
    SELECT batch_file FROM tidy_batches ORDER BY batch_modified_at DESC, batch_file DESC LIMIT 1))),
m AS (SELECT DISTINCT coin_id AS coin_code, symbol, name FROM s WHERE coin_id IS NOT NULL),
cfloor AS (SELECT greatest(COALESCE((SELECT max(coin_key) FROM warehouse_coins), 0),
                           COALESCE((SELECT max(coin_key) FROM warehouse_candles), 0)) AS k),
coins AS (
  SELECT c.coin_key, c.coin_code, COALESCE(m.symbol, c.symbol) AS symbol, COALESCE(m.name, c.name) AS name
  FROM warehouse_coins c LEFT JOIN m ON m.coin_code = c.coin_code
  UNION ALL
  SELECT (SELECT k FROM cfloor) + row_number() OVER (ORDER BY coin_code COLLATE "binary"), coin_code, symbol, name
  FROM m WHERE coin_code NOT IN (SELECT coin_code FROM warehouse_coins)
),
ufloor AS (SELECT greatest(COALESCE((SELECT max(currency_key) FROM warehouse_currencies), 0),
                           COALESCE((SELECT max(currency_key) FROM warehouse_candles), 0)) AS k),
newcur AS (SELECT DISTINCT vs_currency AS currency_code FROM s
           WHERE vs_currency IS NOT NULL AND vs_currency NOT IN (SELECT currency_code FROM warehouse_currencies)),
currencies AS (
  SELECT currency_key, currency_code FROM warehouse_currencies
  UNION ALL
  SELECT (SELECT k FROM ufloor) + row_number() OVER (ORDER BY currency_code COLLATE "binary"), currency_code
  FROM newcur
),
intervals AS (
  SELECT interval_key, interval_name, interval_seconds FROM warehouse_intervals
  UNION ALL
  SELECT COALESCE((SELECT max(interval_key) FROM warehouse_intervals), 0) + 1, '1h', 3600
  WHERE NOT EXISTS (SELECT 1 FROM warehouse_intervals WHERE interval_name = '1h')
),
ikey AS (SELECT min(interval_key) AS k FROM intervals WHERE interval_name = '1h'),
times AS (
  SELECT ts_utc FROM warehouse_times
  UNION
  SELECT x FROM (SELECT unnest([open_time, close_time]) AS x FROM s) WHERE x IS NOT NULL
),
p AS (
  SELECT c.coin_key, u.currency_key, (SELECT k FROM ikey) AS interval_key, s.open_time AS open_time_utc,
         s.close_time AS close_time_utc, s.open_price, s.high_price, s.low_price, s.close_price, s.volume,
         s.quote_asset_volume, s.number_of_trades::INT AS number_of_trades
  FROM s JOIN coins c ON c.coin_code = s.coin_id JOIN currencies u ON u.currency_code = s.vs_currency
  WHERE s.open_time IN (SELECT ts_utc FROM times) AND s.close_time IN (SELECT ts_utc FROM times)
),
d AS (SELECT * FROM warehouse_candles a WHERE NOT EXISTS (
    SELECT 1 FROM warehouse_candles b
    WHERE b.coin_key = a.coin_key AND b.currency_key = a.currency_key
      AND b.interval_key = a.interval_key AND b.open_time_utc = a.open_time_utc
      AND b.candle_id > a.candle_id)),
known AS (
  SELECT d.candle_id, d.coin_key, d.currency_key, d.interval_key, d.open_time_utc,
         CASE WHEN p.open_time_utc IS NULL THEN d.close_time_utc ELSE p.close_time_utc END AS close_time_utc,
         CASE WHEN p.open_time_utc IS NULL THEN d.open_price ELSE p.open_price END AS open_price,
         CASE WHEN p.open_time_utc IS NULL THEN d.high_price ELSE p.high_price END AS high_price,
         CASE WHEN p.open_time_utc IS NULL THEN d.low_price ELSE p.low_price END AS low_price,
         CASE WHEN p.open_time_utc IS NULL THEN d.close_price ELSE p.close_price END AS close_price,
         CASE WHEN p.open_time_utc IS NULL THEN d.volume ELSE p.volume END AS volume,
         CASE WHEN p.open_time_utc IS NULL THEN d.quote_asset_volume ELSE p.quote_asset_volume END AS quote_asset_volume,
         CASE WHEN p.open_time_utc IS NULL THEN d.number_of_trades ELSE p.number_of_trades END AS number_of_trades
  FROM d LEFT JOIN p ON p.coin_key = d.coin_key AND p.currency_key = d.currency_key
    AND p.interval_key = d.interval_key AND p.open_time_utc = d.open_time_utc
),
fresh AS (
  SELECT * FROM p WHERE NOT EXISTS (
    SELECT 1 FROM d WHERE p.coin_key = d.coin_key AND p.currency_key = d.currency_key
      AND p.interval_key = d.interval_key AND p.open_time_utc = d.open_time_utc)
),
nxt AS (
  SELECT * FROM known
  UNION ALL
  SELECT COALESCE((SELECT max(candle_id) FROM warehouse_candles), 0)
           + row_number() OVER (ORDER BY coin_key, currency_key, interval_key, open_time_utc) AS candle_id,
         coin_key, currency_key, interval_key, open_time_utc, close_time_utc, open_price, high_price, low_price,
         close_price, volume, quote_asset_volume, number_of_trades
  FROM fresh
)
SELECT n.candle_id, c.coin_code, u.currency_code, i.interval_name, n.open_time_utc, n.close_time_utc,
       n.open_price, n.high_price, n.low_price, n.close_price, n.volume, n.quote_asset_volume, n.number_of_trades
FROM nxt n LEFT JOIN coins c ON c.coin_key = n.coin_key LEFT JOIN currencies u ON u.currency_key = n.currency_key
LEFT JOIN intervals i ON i.interval_key = n.interval_key
