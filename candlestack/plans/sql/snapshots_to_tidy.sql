WITH docs AS (SELECT * FROM raw_snapshots WHERE len(market_data) > 0),
bad AS (
  SELECT count(*) AS n FROM docs
  WHERE extracted_at_utc IS NOT NULL
    AND (NOT regexp_full_match(extracted_at_utc, '[0-9]{8}T[0-9]{6}Z')
         OR try_strptime(extracted_at_utc, '%Y%m%dT%H%M%SZ') IS NULL)
), c AS (SELECT extracted_at_utc, vs_currency, unnest(market_data) AS m FROM docs)
SELECT CASE WHEN (SELECT n FROM bad) > 0 OR extracted_at_utc IS NULL THEN extracted_at_utc
            ELSE strftime(strptime(extracted_at_utc, '%Y%m%dT%H%M%SZ'), '%Y-%m-%dT%H:%M:%SZ') END AS extracted_at_utc,
       m.coin_id AS coin_id, m.symbol AS symbol, m.name AS name, vs_currency,
       strftime(make_timestamp((m.open_time // 1000) * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS open_time,
       strftime(make_timestamp((m.close_time // 1000) * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS close_time,
       m.open_price AS open_price, m.high_price AS high_price, m.low_price AS low_price,
       m.close_price AS close_price, m.volume AS volume, m.quote_asset_volume AS quote_asset_volume,
       m.number_of_trades AS number_of_trades
FROM c
