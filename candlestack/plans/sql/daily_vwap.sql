WITH f AS (SELECT * FROM warehouse_candles a WHERE NOT EXISTS (
    SELECT 1 FROM warehouse_candles b
    WHERE b.coin_key = a.coin_key AND b.currency_key = a.currency_key
      AND b.interval_key = a.interval_key AND b.open_time_utc = a.open_time_utc
      AND b.candle_id > a.candle_id))
SELECT c.coin_code, f.currency_key, f.open_time_utc::DATE AS day,
       CASE WHEN sum(f.volume) <> 0
            THEN sum(f.quote_asset_volume)::DOUBLE / sum(f.volume)::DOUBLE END AS vwap,
       count(*)::BIGINT AS candles
FROM f JOIN warehouse_coins c ON c.coin_key = f.coin_key
WHERE f.currency_key IS NOT NULL AND f.open_time_utc IS NOT NULL AND f.volume IS NOT NULL
  AND f.quote_asset_volume IS NOT NULL
GROUP BY c.coin_code, f.currency_key, f.open_time_utc::DATE
