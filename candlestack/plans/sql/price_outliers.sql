WITH f AS (SELECT * FROM warehouse_candles a WHERE NOT EXISTS (
    SELECT 1 FROM warehouse_candles b
    WHERE b.coin_key = a.coin_key AND b.currency_key = a.currency_key
      AND b.interval_key = a.interval_key AND b.open_time_utc = a.open_time_utc
      AND b.candle_id > a.candle_id)),
r AS (SELECT coin_key, currency_key, interval_key, open_time_utc, close_price, close_price::DECIMAL(30,8) AS price FROM f
      WHERE coin_key IS NOT NULL AND currency_key IS NOT NULL AND interval_key IS NOT NULL
        AND open_time_utc IS NOT NULL AND close_price IS NOT NULL),
near AS (SELECT a.coin_key, a.currency_key, a.interval_key, a.open_time_utc, a.close_price, a.price, b.price AS other
         FROM r a JOIN r b ON b.coin_key = a.coin_key AND b.currency_key = a.currency_key AND b.interval_key = a.interval_key
          AND b.open_time_utc BETWEEN a.open_time_utc - INTERVAL 12 HOUR AND a.open_time_utc + INTERVAL 12 HOUR),
ranked AS (SELECT *, row_number() OVER w AS i, count(*) OVER (PARTITION BY coin_key, currency_key, interval_key, open_time_utc) AS n
           FROM near WINDOW w AS (PARTITION BY coin_key, currency_key, interval_key, open_time_utc ORDER BY other)),
medians AS (SELECT coin_key, currency_key, interval_key, open_time_utc,
                   (min(other) + max(other))::DECIMAL(32,8) AS twice
            FROM ranked WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY ALL),
far AS (SELECT near.*, twice, abs(2 * other - twice) AS distance
        FROM near JOIN medians USING (coin_key, currency_key, interval_key, open_time_utc)),
far_ranked AS (SELECT *, row_number() OVER (PARTITION BY coin_key, currency_key, interval_key, open_time_utc ORDER BY distance) AS i,
                      count(*) OVER (PARTITION BY coin_key, currency_key, interval_key, open_time_utc) AS n FROM far),
spreads AS (SELECT coin_key, currency_key, interval_key, open_time_utc, close_price, price, twice,
                   min(distance) + max(distance) AS four
            FROM far_ranked WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY ALL)
SELECT s.coin_key, currency_key, interval_key, open_time_utc, coin_code, close_price,
       twice::DOUBLE / 2 AS median_price, four::DOUBLE / 4 AS spread
FROM spreads s LEFT JOIN warehouse_coins c ON c.coin_key = s.coin_key
WHERE 2 * abs(2 * price - twice) > 5 * four
