SELECT c.coin_code, t.year, t.week_of_year, count(*)::BIGINT AS candles,
       sum(f.volume)::DECIMAL(38,8) AS volume, sum(f.number_of_trades)::BIGINT AS trades
FROM warehouse_candles f
JOIN warehouse_coins c ON c.coin_key = f.coin_key
JOIN warehouse_times t ON t.ts_utc = f.open_time_utc
GROUP BY c.coin_code, t.year, t.week_of_year
