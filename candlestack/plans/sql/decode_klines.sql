WITH p AS (
  SELECT payload_id, run_stamp, coin_slug, attempt, http_status, body,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'ARRAY'
               AND COALESCE(list_bool_and(list_transform(json_extract(body::JSON, '$[*]'),
                                                         lambda e: json_type(e) IN ('ARRAY', 'NULL'))), true)
              THEN try_cast(body::JSON AS VARCHAR[][]) END AS k
  FROM kline_payloads
), s AS (
  SELECT *, CASE
      WHEN k IS NULL THEN 'malformed_json'
      WHEN len(k) = 0 THEN 'empty'
      WHEN list_bool_or(list_transform(k, lambda x: x IS NULL OR len(x) < 9)) THEN 'short_kline'
      WHEN list_bool_or(list_transform(k, lambda x: NOT COALESCE(
             regexp_full_match(x[1], '-?[0-9]+') AND try_cast(x[1] AS BIGINT) IS NOT NULL
             AND regexp_full_match(x[7], '-?[0-9]+') AND try_cast(x[7] AS BIGINT) IS NOT NULL
             AND regexp_full_match(x[9], '-?[0-9]+') AND try_cast(x[9] AS BIGINT) IS NOT NULL
             AND try_cast(x[2] AS DOUBLE) IS NOT NULL AND try_cast(x[3] AS DOUBLE) IS NOT NULL
             AND try_cast(x[4] AS DOUBLE) IS NOT NULL AND try_cast(x[5] AS DOUBLE) IS NOT NULL
             AND try_cast(x[6] AS DOUBLE) IS NOT NULL AND try_cast(x[8] AS DOUBLE) IS NOT NULL, false)))
        THEN 'bad_number'
    END AS problem, COALESCE(len(k), 0) AS klines
  FROM p
), a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_stamp, coin_slug, attempt ORDER BY payload_id) AS c
                 FROM s) WHERE c = 1
), q AS (
  SELECT *, row_number() OVER (PARTITION BY run_stamp, coin_slug ORDER BY attempt) AS seq FROM a
), d AS (
  SELECT run_stamp, coin_slug, min(seq) FILTER (WHERE http_status <> 429 OR seq > 3) AS dseq,
         max(seq) AS lastseq, count(*) AS recorded
  FROM q GROUP BY run_stamp, coin_slug
), o AS (
  SELECT d.run_stamp, d.coin_slug, q.seq AS decided, d.recorded, q.payload_id, q.http_status, q.problem,
         q.klines, q.k, (q.http_status = 200 AND q.problem IS NULL) AS ok
  FROM d JOIN q ON q.run_stamp = d.run_stamp AND q.coin_slug = d.coin_slug
              AND q.seq = COALESCE(d.dseq, d.lastseq)
),
g AS (SELECT payload_id, k FROM s WHERE http_status = 200 AND problem IS NULL)
SELECT payload_id, t.i::INT AS position, k[t.i][1]::BIGINT AS open_time, k[t.i][2]::DOUBLE AS open_price,
       k[t.i][3]::DOUBLE AS high_price, k[t.i][4]::DOUBLE AS low_price, k[t.i][5]::DOUBLE AS close_price,
       k[t.i][6]::DOUBLE AS volume, k[t.i][7]::BIGINT AS close_time, k[t.i][8]::DOUBLE AS quote_asset_volume,
       k[t.i][9]::BIGINT AS number_of_trades
FROM g, unnest(generate_series(1, len(g.k))) AS t(i)
