SELECT coin_key, currency_key, interval_key, open_time_utc, count(*)::BIGINT AS copies,
       max(candle_id) AS kept_candle_id,
       count(DISTINCT row(close_time_utc, open_price, high_price, low_price, close_price, volume,
                          quote_asset_volume, number_of_trades)) > 1 AS differs
FROM warehouse_candles
WHERE coin_key IS NOT NULL AND currency_key IS NOT NULL AND interval_key IS NOT NULL
  AND open_time_utc IS NOT NULL
GROUP BY coin_key, currency_key, interval_key, open_time_utc
HAVING count(*) >= 2
