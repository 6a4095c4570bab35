WITH c AS (SELECT snapshot_id, coin_id AS document_coin, unnest(market_data) AS m
           FROM raw_snapshots WHERE len(market_data) > 0)
SELECT snapshot_id, document_coin, m.coin_id AS candle_coin, count(*)::BIGINT AS candles
FROM c WHERE m.coin_id IS DISTINCT FROM document_coin
GROUP BY snapshot_id, document_coin, m.coin_id
