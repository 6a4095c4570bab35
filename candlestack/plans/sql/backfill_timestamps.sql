WITH flags AS (
  SELECT batch_file,
         bool_and((open_time IS NULL OR regexp_full_match(open_time, '-?[0-9]+')
                   OR (regexp_full_match(open_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                       AND try_strptime(open_time, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL))
              AND (close_time IS NULL OR regexp_full_match(close_time, '-?[0-9]+')
                   OR (regexp_full_match(close_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                       AND try_strptime(close_time, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL))) AS convertible,
         bool_and(extracted_at_utc IS NULL
                  OR (regexp_full_match(extracted_at_utc, '[0-9]{8}T[0-9]{6}Z')
                      AND try_strptime(extracted_at_utc, '%Y%m%dT%H%M%SZ') IS NOT NULL)
                  OR (regexp_full_match(extracted_at_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                      AND try_strptime(extracted_at_utc, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)) AS stamps
  FROM tidy_batches GROUP BY batch_file
)
SELECT t.batch_file,
       CASE WHEN f.stamps AND regexp_full_match(t.extracted_at_utc, '[0-9]{8}T[0-9]{6}Z')
                 AND try_strptime(t.extracted_at_utc, '%Y%m%dT%H%M%SZ') IS NOT NULL
            THEN strftime(strptime(t.extracted_at_utc, '%Y%m%dT%H%M%SZ'), '%Y-%m-%dT%H:%M:%SZ')
            ELSE t.extracted_at_utc END AS extracted_at_utc,
       t.coin_id, t.symbol, t.name, t.vs_currency,
       CASE WHEN regexp_full_match(t.open_time, '-?[0-9]+')
            THEN strftime(make_timestamp((t.open_time::BIGINT // 1000) * 1000000), '%Y-%m-%dT%H:%M:%SZ')
            ELSE t.open_time END AS open_time,
       CASE WHEN regexp_full_match(t.close_time, '-?[0-9]+')
            THEN strftime(make_timestamp((t.close_time::BIGINT // 1000) * 1000000), '%Y-%m-%dT%H:%M:%SZ')
            ELSE t.close_time END AS close_time,
       t.open_price, t.high_price, t.low_price, t.close_price, t.volume, t.quote_asset_volume, t.number_of_trades
FROM tidy_batches t JOIN flags f ON f.batch_file = t.batch_file
WHERE f.convertible
