-- mean_baselines
WITH rk AS (
  SELECT user_id, item_id, AVG(rating) AS rating
  FROM (SELECT DISTINCT user_id, item_id, rating, ts, loaded_at FROM ratings WHERE rating IS NOT NULL)
  GROUP BY user_id, item_id
), tp AS (
  SELECT DISTINCT user_id, item_id FROM test_pairs
), train AS (
  SELECT * FROM rk
  WHERE NOT EXISTS (SELECT 1 FROM tp WHERE tp.user_id = rk.user_id AND tp.item_id = rk.item_id)
), g AS (SELECT AVG(rating) AS g FROM train),
um AS (SELECT user_id, AVG(rating) AS m FROM train GROUP BY 1), im AS (SELECT item_id, AVG(rating) AS m FROM train GROUP BY 1),
s AS (SELECT tp.user_id, tp.item_id, rk.rating, um.m AS um, im.m AS im, g.g FROM tp JOIN rk USING (user_id, item_id)
      LEFT JOIN um USING (user_id) LEFT JOIN im USING (item_id) CROSS JOIN g)
SELECT 'global' AS predictor, COUNT(*) AS n, SQRT(AVG((g - rating) * (g - rating))) AS rmse FROM s
UNION ALL SELECT 'user_mean', COUNT(*), SQRT(AVG((COALESCE(um, g) - rating) * (COALESCE(um, g) - rating))) FROM s
UNION ALL SELECT 'item_mean', COUNT(*), SQRT(AVG((COALESCE(im, g) - rating) * (COALESCE(im, g) - rating))) FROM s
