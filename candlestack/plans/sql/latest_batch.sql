WITH b AS (
  SELECT batch_file, batch_modified_at FROM tidy_batches
  ORDER BY batch_modified_at DESC, batch_file DESC LIMIT 1
)
SELECT b.batch_file, b.batch_modified_at, count(*)::BIGINT AS row_count
FROM tidy_batches t JOIN b ON t.batch_file = b.batch_file
GROUP BY b.batch_file, b.batch_modified_at
