-- leave_one_out_means
WITH rk AS (
  SELECT user_id, item_id, AVG(rating) AS rating
  FROM (SELECT DISTINCT user_id, item_id, rating, ts, loaded_at FROM ratings WHERE rating IS NOT NULL)
  GROUP BY user_id, item_id
), tp AS (
  SELECT DISTINCT user_id, item_id FROM test_pairs
), train AS (
  SELECT * FROM rk
  WHERE NOT EXISTS (SELECT 1 FROM tp WHERE tp.user_id = rk.user_id AND tp.item_id = rk.item_id)
), s AS (SELECT user_id, COUNT(*) AS n, SUM(rating) AS sm FROM train GROUP BY user_id)
SELECT t.user_id, t.item_id, s.n - 1 AS n_other,
       CASE WHEN s.n > 1 THEN (s.sm - t.rating) / (s.n - 1) END AS mean_without
FROM train t JOIN s USING (user_id)
