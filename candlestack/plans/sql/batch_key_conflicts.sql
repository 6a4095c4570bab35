WITH labels AS (
  SELECT batch_file, coin_id, count(*) AS n FROM (
    SELECT DISTINCT batch_file, coin_id, symbol, name FROM tidy_batches WHERE coin_id IS NOT NULL)
  GROUP BY batch_file, coin_id HAVING count(*) >= 2
), candles AS (
  SELECT batch_file, coin_id, open_time, count(*) AS n FROM tidy_batches
  WHERE coin_id IS NOT NULL AND vs_currency IS NOT NULL AND open_time IS NOT NULL AND close_time IS NOT NULL
  GROUP BY batch_file, coin_id, vs_currency, open_time HAVING count(*) >= 2
)
SELECT batch_file, 'labels' AS kind, coin_id, NULL::VARCHAR AS open_time, n::BIGINT AS occurrences FROM labels
UNION ALL
SELECT batch_file, 'candle', coin_id, open_time, n::BIGINT FROM candles
