WITH p AS (
  SELECT snapshot_id, extracted_at_utc AS s,
         CASE WHEN regexp_full_match(extracted_at_utc, '[0-9]{8}T[0-9]{6}Z')
              THEN try_strptime(extracted_at_utc, '%Y%m%dT%H%M%SZ') END AS t
  FROM raw_snapshots
), bad AS (SELECT count(*) AS n FROM p WHERE s IS NOT NULL AND t IS NULL)
SELECT snapshot_id,
       CASE WHEN (SELECT n FROM bad) > 0 THEN s ELSE strftime(t, '%Y-%m-%dT%H:%M:%SZ') END AS stamp
FROM p
