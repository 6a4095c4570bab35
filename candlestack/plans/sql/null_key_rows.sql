SELECT batch_file,
       count(*) FILTER (WHERE coin_id IS NULL)::BIGINT AS null_coin,
       count(*) FILTER (WHERE vs_currency IS NULL)::BIGINT AS null_currency,
       count(*) FILTER (WHERE open_time IS NULL)::BIGINT AS null_open_time,
       count(*) FILTER (WHERE close_time IS NULL)::BIGINT AS null_close_time,
       count(*) FILTER (WHERE coin_id IS NULL OR vs_currency IS NULL OR open_time IS NULL
                        OR close_time IS NULL)::BIGINT AS dropped
FROM tidy_batches
GROUP BY batch_file
HAVING count(*) FILTER (WHERE coin_id IS NULL OR vs_currency IS NULL OR open_time IS NULL
                        OR close_time IS NULL) > 0
