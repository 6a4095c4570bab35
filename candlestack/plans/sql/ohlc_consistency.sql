WITH f AS (
  SELECT batch_file, coin_id, vs_currency, open_time,
         list_filter([
           CASE WHEN high_price < open_price THEN 'high_below_open' END,
           CASE WHEN high_price < close_price THEN 'high_below_close' END,
           CASE WHEN high_price < low_price THEN 'high_below_low' END,
           CASE WHEN low_price > open_price THEN 'low_above_open' END,
           CASE WHEN low_price > close_price THEN 'low_above_close' END,
           CASE WHEN volume < 0 THEN 'negative_volume' END,
           CASE WHEN quote_asset_volume < 0 THEN 'negative_quote_volume' END,
           CASE WHEN number_of_trades < 0 THEN 'negative_trades' END], lambda x: x IS NOT NULL) AS problems
  FROM tidy_batches
)
SELECT * FROM f WHERE len(problems) > 0
