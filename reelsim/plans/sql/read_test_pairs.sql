-- read_test_pairs
SELECT user_id, item_id, COUNT(*) AS n_rows FROM test_pairs GROUP BY user_id, item_id
