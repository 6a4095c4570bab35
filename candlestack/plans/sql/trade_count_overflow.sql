SELECT batch_file, coin_id, open_time, number_of_trades
FROM tidy_batches
WHERE number_of_trades > 2147483647 OR number_of_trades < -2147483648
