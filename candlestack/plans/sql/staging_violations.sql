WITH v AS (
  SELECT batch_file, unnest(['extracted_at_utc', 'open_time', 'close_time']) AS column_name,
         unnest([extracted_at_utc, open_time, close_time]) AS value
  FROM tidy_batches
)
SELECT batch_file, column_name, count(*)::BIGINT AS bad_rows, min(value COLLATE "binary") AS sample
FROM v
WHERE value IS NOT NULL
  AND (NOT regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') OR try_strptime(value, '%Y-%m-%dT%H:%M:%SZ') IS NULL)
GROUP BY batch_file, column_name
