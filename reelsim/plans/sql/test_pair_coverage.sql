-- test_pair_coverage
WITH rk AS (
  SELECT user_id, item_id, AVG(rating) AS rating
  FROM (SELECT DISTINCT user_id, item_id, rating, ts, loaded_at FROM ratings WHERE rating IS NOT NULL)
  GROUP BY user_id, item_id
), tp AS (
  SELECT DISTINCT user_id, item_id FROM test_pairs
), train AS (
  SELECT * FROM rk
  WHERE NOT EXISTS (SELECT 1 FROM tp WHERE tp.user_id = rk.user_id AND tp.item_id = rk.item_id)
), c AS (SELECT user_id, item_id, COUNT(*) AS n_rows FROM test_pairs GROUP BY 1, 2)
SELECT c.user_id, c.item_id, c.n_rows,
       EXISTS (SELECT 1 FROM train t WHERE t.user_id = c.user_id) AS user_known,
       EXISTS (SELECT 1 FROM train t WHERE t.item_id = c.item_id) AS item_known,
       EXISTS (SELECT 1 FROM train t WHERE t.user_id = c.user_id)
         AND EXISTS (SELECT 1 FROM train t WHERE t.item_id = c.item_id) AS warm,
       EXISTS (SELECT 1 FROM rk WHERE rk.user_id = c.user_id AND rk.item_id = c.item_id) AS has_truth
FROM c
