WITH h AS (
  SELECT DISTINCT coin_key, currency_key, interval_key, open_time_utc FROM warehouse_candles
  WHERE coin_key IS NOT NULL AND currency_key IS NOT NULL AND interval_key IS NOT NULL
    AND open_time_utc IS NOT NULL
), n AS (
  SELECT *, lead(open_time_utc) OVER (PARTITION BY coin_key, currency_key, interval_key
                                      ORDER BY open_time_utc) AS nxt
  FROM h
)
SELECT n.coin_key, n.currency_key, n.interval_key, c.coin_code,
       n.open_time_utc + INTERVAL 1 HOUR AS gap_start, n.nxt - INTERVAL 1 HOUR AS gap_end,
       ((epoch_us(n.nxt) - epoch_us(n.open_time_utc)) // 3600000000 - 1)::BIGINT AS missing_hours
FROM n LEFT JOIN warehouse_coins c ON c.coin_key = n.coin_key
WHERE n.nxt > n.open_time_utc + INTERVAL 1 HOUR
