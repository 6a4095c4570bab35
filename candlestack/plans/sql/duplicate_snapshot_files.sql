SELECT file_name, count(*)::BIGINT AS copies,
       count(DISTINCT row(extracted_at_utc, coin_id, vs_currency, source, market_data)) = 1 AS identical,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM raw_snapshots GROUP BY file_name HAVING count(*) >= 2
