SELECT * FROM warehouse_candles a WHERE NOT EXISTS (
    SELECT 1 FROM warehouse_candles b
    WHERE b.coin_key = a.coin_key AND b.currency_key = a.currency_key
      AND b.interval_key = a.interval_key AND b.open_time_utc = a.open_time_utc
      AND b.candle_id > a.candle_id)
