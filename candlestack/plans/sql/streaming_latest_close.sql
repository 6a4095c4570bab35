WITH f AS (
  SELECT r.snapshot_id, t.i AS position, r.landed_at, r.vs_currency, r.market_data[t.i] AS c
  FROM raw_snapshots r, unnest(generate_series(1, len(r.market_data))) AS t(i)
  WHERE len(r.market_data) > 0
), k AS (
  SELECT *, row_number() OVER (PARTITION BY c.coin_id, vs_currency, c.open_time
                               ORDER BY landed_at DESC, snapshot_id DESC, position DESC) AS rn
  FROM f WHERE c.coin_id IS NOT NULL AND vs_currency IS NOT NULL AND c.open_time IS NOT NULL
), t AS (
  SELECT c.coin_id AS coin_id, vs_currency, c.open_time AS open_time, c.close_time AS close_time,
         c.close_price AS close_price FROM k WHERE rn = 1
), l AS (
  SELECT *, row_number() OVER (PARTITION BY coin_id, vs_currency ORDER BY open_time DESC) AS rn FROM t
)
SELECT coin_id, vs_currency, open_time, close_time, close_price FROM l WHERE rn = 1
