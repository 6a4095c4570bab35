SELECT snapshot_id, len(market_data)::INT AS candles FROM raw_snapshots WHERE len(market_data) > 0
