WITH bad AS (
  SELECT DISTINCT batch_file FROM (
    SELECT batch_file, unnest([extracted_at_utc, open_time, close_time]) AS value FROM tidy_batches)
  WHERE value IS NOT NULL
    AND (NOT regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') OR try_strptime(value, '%Y-%m-%dT%H:%M:%SZ') IS NULL)
), labels AS (
  SELECT DISTINCT batch_file FROM (
    SELECT batch_file, coin_id FROM (
      SELECT DISTINCT batch_file, coin_id, symbol, name FROM tidy_batches WHERE coin_id IS NOT NULL)
    GROUP BY batch_file, coin_id HAVING count(*) >= 2)
), candles AS (
  SELECT DISTINCT batch_file FROM (
    SELECT batch_file FROM tidy_batches
    WHERE coin_id IS NOT NULL AND vs_currency IS NOT NULL AND open_time IS NOT NULL AND close_time IS NOT NULL
    GROUP BY batch_file, coin_id, vs_currency, open_time HAVING count(*) >= 2)
), rowwise AS (
  SELECT batch_file,
         bool_or(coin_id IS NOT NULL AND (symbol IS NULL OR name IS NULL)) AS null_label,
         bool_or(coin_id IS NOT NULL AND vs_currency IS NOT NULL AND open_time IS NOT NULL
                 AND close_time IS NOT NULL AND number_of_trades > 2147483647) AS trade_overflow
  FROM tidy_batches GROUP BY batch_file
), f AS (
  SELECT r.batch_file,
         r.batch_file IN (SELECT batch_file FROM bad) AS bad_time_text,
         r.batch_file IN (SELECT batch_file FROM labels) AS label_conflict,
         r.batch_file IN (SELECT batch_file FROM candles) AS repeated_candle,
         COALESCE(r.null_label, false) AS null_label,
         COALESCE(r.trade_overflow, false) AS trade_overflow
  FROM rowwise r
)
SELECT *, NOT (bad_time_text OR label_conflict OR repeated_candle OR null_label OR trade_overflow) AS loadable
FROM f
