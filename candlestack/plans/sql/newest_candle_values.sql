WITH f AS (
  SELECT r.snapshot_id, t.i AS position, r.extracted_at_utc, r.landed_at, r.vs_currency,
         r.market_data[t.i] AS c
  FROM raw_snapshots r, unnest(generate_series(1, len(r.market_data))) AS t(i)
  WHERE len(r.market_data) > 0
), k AS (
  SELECT *, row_number() OVER (
    PARTITION BY c.coin_id, vs_currency, c.open_time
    ORDER BY extracted_at_utc DESC NULLS LAST, landed_at DESC, snapshot_id DESC, position ASC) AS rn
  FROM f WHERE c.coin_id IS NOT NULL AND c.open_time IS NOT NULL
)
SELECT c.coin_id AS coin_id, vs_currency, c.open_time AS open_time, c.close_time AS close_time,
       c.open_price AS open_price, c.high_price AS high_price, c.low_price AS low_price,
       c.close_price AS close_price, c.volume AS volume, c.quote_asset_volume AS quote_asset_volume,
       c.number_of_trades AS number_of_trades, snapshot_id
FROM k WHERE rn = 1
