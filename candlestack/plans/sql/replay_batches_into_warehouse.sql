WITH vals AS (
  SELECT batch_file, unnest([extracted_at_utc, open_time, close_time]) AS value FROM tidy_batches
), bad_time AS (
  SELECT DISTINCT batch_file FROM vals
  WHERE value IS NOT NULL
    AND (NOT regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
         OR try_strptime(value, '%Y-%m-%dT%H:%M:%SZ') IS NULL)
), bad_labels AS (
  SELECT DISTINCT batch_file FROM (
    SELECT batch_file, coin_id FROM (
      SELECT DISTINCT batch_file, coin_id, symbol, name FROM tidy_batches WHERE coin_id IS NOT NULL)
    GROUP BY batch_file, coin_id HAVING count(*) >= 2)
), bad_candles AS (
  SELECT DISTINCT batch_file FROM (
    SELECT batch_file FROM tidy_batches
    WHERE coin_id IS NOT NULL AND vs_currency IS NOT NULL AND open_time IS NOT NULL AND close_time IS NOT NULL
    GROUP BY batch_file, coin_id, vs_currency, open_time HAVING count(*) >= 2)
), bad_rows AS (
  SELECT batch_file FROM tidy_batches GROUP BY batch_file
  HAVING bool_or(coin_id IS NOT NULL AND (symbol IS NULL OR name IS NULL))
      OR bool_or(coin_id IS NOT NULL AND vs_currency IS NOT NULL AND open_time IS NOT NULL
                 AND close_time IS NOT NULL
                 AND (number_of_trades > 2147483647 OR number_of_trades < -2147483648))
      OR bool_or((open_price IS NOT NULL AND try_cast(open_price AS DECIMAL(38,8)) IS NULL)
              OR (high_price IS NOT NULL AND try_cast(high_price AS DECIMAL(38,8)) IS NULL)
              OR (low_price IS NOT NULL AND try_cast(low_price AS DECIMAL(38,8)) IS NULL)
              OR (close_price IS NOT NULL AND try_cast(close_price AS DECIMAL(38,8)) IS NULL)
              OR (volume IS NOT NULL AND try_cast(volume AS DECIMAL(38,8)) IS NULL)
              OR (quote_asset_volume IS NOT NULL AND try_cast(quote_asset_volume AS DECIMAL(38,8)) IS NULL))
), loadable AS (
  SELECT batch_file, dense_rank() OVER (ORDER BY max(batch_modified_at), batch_file) AS ord
  FROM tidy_batches
  WHERE batch_file NOT IN (SELECT batch_file FROM bad_time) AND batch_file NOT IN (SELECT batch_file FROM bad_labels)
    AND batch_file NOT IN (SELECT batch_file FROM bad_candles) AND batch_file NOT IN (SELECT batch_file FROM bad_rows)
  GROUP BY batch_file
), s AS (
  SELECT l.ord, t.coin_id, t.symbol, t.name, t.vs_currency,
         strptime(t.open_time, '%Y-%m-%dT%H:%M:%SZ') AS open_time,
         strptime(t.close_time, '%Y-%m-%dT%H:%M:%SZ') AS close_time,
         t.open_price::DECIMAL(38,8) AS open_price, t.high_price::DECIMAL(38,8) AS high_price,
         t.low_price::DECIMAL(38,8) AS low_price, t.close_price::DECIMAL(38,8) AS close_price,
         t.volume::DECIMAL(38,8) AS volume, t.quote_asset_volume::DECIMAL(38,8) AS quote_asset_volume,
         t.number_of_trades::INT AS number_of_trades
  FROM tidy_batches t JOIN loadable l ON l.batch_file = t.batch_file
), m AS (
  SELECT coin_id AS coin_code, arg_max_null(symbol, ord) AS symbol, arg_max_null(name, ord) AS name,
         min(ord) AS first
  FROM s WHERE coin_id IS NOT NULL GROUP BY coin_id
), cfloor AS (SELECT greatest(COALESCE((SELECT max(coin_key) FROM warehouse_coins), 0),
                              COALESCE((SELECT max(coin_key) FROM warehouse_candles), 0)) AS k),
coins AS (
  SELECT c.coin_key, c.coin_code, COALESCE(m.symbol, c.symbol) AS symbol, COALESCE(m.name, c.name) AS name
  FROM warehouse_coins c LEFT JOIN m ON m.coin_code = c.coin_code
  UNION ALL
  SELECT (SELECT k FROM cfloor) + row_number() OVER (ORDER BY first, coin_code COLLATE "binary"),
         coin_code, symbol, name
  FROM m WHERE coin_code NOT IN (SELECT coin_code FROM warehouse_coins)
), ufloor AS (SELECT greatest(COALESCE((SELECT max(currency_key) FROM warehouse_currencies), 0),
                              COALESCE((SELECT max(currency_key) FROM warehouse_candles), 0)) AS k),
ucodes AS (SELECT vs_currency AS currency_code, min(ord) AS first FROM s WHERE vs_currency IS NOT NULL
           GROUP BY vs_currency),
currencies AS (
  SELECT currency_key, currency_code FROM warehouse_currencies
  UNION ALL
  SELECT (SELECT k FROM ufloor) + row_number() OVER (ORDER BY first, currency_code COLLATE "binary"), currency_code
  FROM ucodes WHERE currency_code NOT IN (SELECT currency_code FROM warehouse_currencies)
), intervals AS (
  SELECT interval_key, interval_name, interval_seconds FROM warehouse_intervals
  UNION ALL
  SELECT COALESCE((SELECT max(interval_key) FROM warehouse_intervals), 0) + 1, '1h', 3600
  WHERE NOT EXISTS (SELECT 1 FROM warehouse_intervals WHERE interval_name = '1h')
    AND EXISTS (SELECT 1 FROM loadable)
), last AS (
  SELECT coin_id, vs_currency, open_time, min(ord) AS first,
         arg_max_null(row(close_time, open_price, high_price, low_price, close_price, volume, quote_asset_volume,
                          number_of_trades), ord) AS v
  FROM s WHERE coin_id IS NOT NULL AND vs_currency IS NOT NULL AND open_time IS NOT NULL AND close_time IS NOT NULL
  GROUP BY coin_id, vs_currency, open_time
), p AS (
  SELECT c.coin_key, u.currency_key, (SELECT min(interval_key) FROM intervals WHERE interval_name = '1h') AS interval_key,
         l.open_time AS open_time_utc, l.first, l.v
  FROM last l JOIN coins c ON c.coin_code = l.coin_id JOIN currencies u ON u.currency_code = l.vs_currency
), d AS (  -- repeated candles are repaired by the first batch that loads
  SELECT * FROM warehouse_candles a WHERE NOT EXISTS (SELECT 1 FROM loadable) OR NOT EXISTS (
    SELECT 1 FROM warehouse_candles b
    WHERE b.coin_key = a.coin_key AND b.currency_key = a.currency_key
      AND b.interval_key = a.interval_key AND b.open_time_utc = a.open_time_utc
      AND b.candle_id > a.candle_id)
), known AS (
  SELECT d.candle_id, d.coin_key, d.currency_key, d.interval_key, d.open_time_utc,
         CASE WHEN p.v IS NULL THEN d.close_time_utc ELSE p.v[1] END AS close_time_utc,
         CASE WHEN p.v IS NULL THEN d.open_price ELSE p.v[2] END AS open_price,
         CASE WHEN p.v IS NULL THEN d.high_price ELSE p.v[3] END AS high_price,
         CASE WHEN p.v IS NULL THEN d.low_price ELSE p.v[4] END AS low_price,
         CASE WHEN p.v IS NULL THEN d.close_price ELSE p.v[5] END AS close_price,
         CASE WHEN p.v IS NULL THEN d.volume ELSE p.v[6] END AS volume,
         CASE WHEN p.v IS NULL THEN d.quote_asset_volume ELSE p.v[7] END AS quote_asset_volume,
         CASE WHEN p.v IS NULL THEN d.number_of_trades ELSE p.v[8] END AS number_of_trades
  FROM d LEFT JOIN p ON p.coin_key = d.coin_key AND p.currency_key = d.currency_key
    AND p.interval_key = d.interval_key AND p.open_time_utc = d.open_time_utc
), fresh AS (
  SELECT * FROM p WHERE NOT EXISTS (
    SELECT 1 FROM d WHERE p.coin_key = d.coin_key AND p.currency_key = d.currency_key
      AND p.interval_key = d.interval_key AND p.open_time_utc = d.open_time_utc)
), nxt AS (
  SELECT * FROM known
  UNION ALL
  SELECT COALESCE((SELECT max(candle_id) FROM warehouse_candles), 0)
           + row_number() OVER (ORDER BY first, coin_key, currency_key, interval_key, open_time_utc),
         coin_key, currency_key, interval_key, open_time_utc, v[1], v[2], v[3], v[4], v[5], v[6], v[7], v[8]
  FROM fresh
)
SELECT n.candle_id, c.coin_code, u.currency_code, i.interval_name, n.open_time_utc, n.close_time_utc,
       n.open_price, n.high_price, n.low_price, n.close_price, n.volume, n.quote_asset_volume, n.number_of_trades
FROM nxt n LEFT JOIN coins c ON c.coin_key = n.coin_key LEFT JOIN currencies u ON u.currency_key = n.currency_key
LEFT JOIN intervals i ON i.interval_key = n.interval_key
