SELECT extracted_at_utc, coin_id, symbol, name, vs_currency, open_time, close_time, open_price, high_price,
       low_price, close_price, volume, quote_asset_volume, number_of_trades
FROM tidy_batches
