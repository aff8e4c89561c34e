-- cold_items
WITH rk AS (
  SELECT user_id, item_id, AVG(rating) AS rating
  FROM (SELECT DISTINCT user_id, item_id, rating, ts, loaded_at FROM ratings WHERE rating IS NOT NULL)
  GROUP BY user_id, item_id
), tp AS (
  SELECT DISTINCT user_id, item_id FROM test_pairs
), train AS (
  SELECT * FROM rk
  WHERE NOT EXISTS (SELECT 1 FROM tp WHERE tp.user_id = rk.user_id AND tp.item_id = rk.item_id)
)
SELECT m.item_id,
       (SELECT COUNT(*) FROM tp WHERE tp.item_id = m.item_id) AS n_test_pairs,
       (SELECT COUNT(*) FROM ratings r WHERE r.item_id = m.item_id) AS n_rows
FROM (SELECT DISTINCT item_id FROM movies) m
WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.item_id = m.item_id)
