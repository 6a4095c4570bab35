WITH f AS (SELECT * FROM warehouse_candles a WHERE NOT EXISTS (
    SELECT 1 FROM warehouse_candles b
    WHERE b.coin_key = a.coin_key AND b.currency_key = a.currency_key
      AND b.interval_key = a.interval_key AND b.open_time_utc = a.open_time_utc
      AND b.candle_id > a.candle_id))
SELECT coin_key, currency_key, interval_key, open_time_utc::DATE AS day,
       arg_min_null(open_price, open_time_utc) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max_null(close_price, open_time_utc) AS close_price,
       sum(volume)::DECIMAL(38,8) AS volume, sum(quote_asset_volume)::DECIMAL(38,8) AS quote_asset_volume,
       sum(number_of_trades)::BIGINT AS number_of_trades, count(*)::BIGINT AS hours
FROM f
WHERE coin_key IS NOT NULL AND currency_key IS NOT NULL AND interval_key IS NOT NULL
  AND open_time_utc IS NOT NULL
GROUP BY coin_key, currency_key, interval_key, open_time_utc::DATE
