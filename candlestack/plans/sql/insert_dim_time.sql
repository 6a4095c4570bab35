WITH s AS (SELECT try_strptime(extracted_at_utc, '%Y-%m-%dT%H:%M:%SZ') AS extracted_at_utc, coin_id, symbol, name,
         vs_currency, try_strptime(open_time, '%Y-%m-%dT%H:%M:%SZ') AS open_time,
         try_strptime(close_time, '%Y-%m-%dT%H:%M:%SZ') AS close_time,
         open_price::DECIMAL(38,8) AS open_price, high_price::DECIMAL(38,8) AS high_price,
         low_price::DECIMAL(38,8) AS low_price, close_price::DECIMAL(38,8) AS close_price,
         volume::DECIMAL(38,8) AS volume, quote_asset_volume::DECIMAL(38,8) AS quote_asset_volume,
         number_of_trades
  FROM (SELECT * FROM tidy_batches WHERE batch_file = (
    SELECT batch_file FROM tidy_batches ORDER BY batch_modified_at DESC, batch_file DESC LIMIT 1))),
t AS (SELECT DISTINCT x AS ts_utc FROM (SELECT unnest([open_time, close_time]) AS x FROM s) WHERE x IS NOT NULL),
new AS (SELECT (epoch_us(ts_utc) // 1000000)::BIGINT AS time_id, ts_utc FROM t)
SELECT * FROM warehouse_times
UNION ALL
SELECT time_id, ts_utc, ts_utc::DATE, year(ts_utc)::INT, month(ts_utc)::INT, day(ts_utc)::INT,
       hour(ts_utc)::INT, dayofweek(ts_utc)::INT, week(ts_utc)::INT
FROM new WHERE time_id NOT IN (SELECT time_id FROM warehouse_times)
