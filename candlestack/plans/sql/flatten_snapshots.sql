SELECT r.snapshot_id, t.i::INT AS position, r.extracted_at_utc, r.vs_currency,
       r.market_data[t.i].coin_id AS coin_id, r.market_data[t.i].symbol AS symbol,
       r.market_data[t.i].name AS name, r.market_data[t.i].open_time AS open_time,
       r.market_data[t.i].close_time AS close_time, r.market_data[t.i].open_price AS open_price,
       r.market_data[t.i].high_price AS high_price, r.market_data[t.i].low_price AS low_price,
       r.market_data[t.i].close_price AS close_price, r.market_data[t.i].volume AS volume,
       r.market_data[t.i].quote_asset_volume AS quote_asset_volume,
       r.market_data[t.i].number_of_trades AS number_of_trades
FROM raw_snapshots r, unnest(generate_series(1, len(r.market_data))) AS t(i)
WHERE len(r.market_data) > 0
