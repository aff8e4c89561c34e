-- item_cf_diagnostics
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
SELECT p.model, p.source, COUNT(*) AS n_pairs, COUNT(rk.rating) AS n_scored
FROM (
  SELECT 'exact' AS model, user_id, item_id, source FROM (WITH rk AS (
  SELECT user_id, item_id, AVG(rating) AS rating
  FROM (SELECT DISTINCT user_id, item_id, rating, ts, loaded_at FROM ratings WHERE rating IS NOT NULL)
  GROUP BY user_id, item_id
), tp AS (
  SELECT DISTINCT user_id, item_id FROM test_pairs
), train AS (
  SELECT * FROM rk
  WHERE NOT EXISTS (SELECT 1 FROM tp WHERE tp.user_id = rk.user_id AND tp.item_id = rk.item_id)
), inter AS (SELECT DISTINCT user_id, item_id FROM train), xsizes AS (
  SELECT item_id, COUNT(*) AS n FROM inter GROUP BY item_id
), xcommon AS (
  SELECT x.item_id AS item_a, y.item_id AS item_b, COUNT(*) AS n_common
  FROM inter x JOIN inter y ON x.user_id = y.user_id AND x.item_id < y.item_id
  GROUP BY x.item_id, y.item_id
), exact AS (
  SELECT c.item_a, c.item_b, c.n_common * 1.0 / (sa.n + sb.n - c.n_common) AS similarity, c.n_common
  FROM xcommon c JOIN xsizes sa ON sa.item_id = c.item_a JOIN xsizes sb ON sb.item_id = c.item_b
  WHERE c.n_common * 1.0 / (sa.n + sb.n - c.n_common) >= 0.5
), sims AS (SELECT item_a, item_b, similarity FROM exact), dsim AS (
  SELECT item_a AS item_id, item_b AS neighbor_item, similarity FROM sims
  UNION ALL SELECT item_b, item_a, similarity FROM sims
), neigh AS (
  SELECT tp.user_id, tp.item_id, d.neighbor_item, d.similarity, tr.rating,
         ROW_NUMBER() OVER (PARTITION BY tp.user_id, tp.item_id ORDER BY d.similarity DESC, d.neighbor_item DESC) AS rn
  FROM tp JOIN dsim d ON d.item_id = tp.item_id
  JOIN train tr ON tr.user_id = tp.user_id AND tr.item_id = d.neighbor_item
), wsum AS (
  SELECT user_id, item_id, SUM(similarity * rating) AS num, SUM(ABS(similarity)) AS den
  FROM neigh  GROUP BY user_id, item_id
), im AS (
  SELECT item_id, AVG(rating) AS mean FROM train GROUP BY item_id
), preds AS (
  SELECT tp.user_id, tp.item_id,
         LEAST(GREATEST(COALESCE(CASE WHEN w.den <> 0 THEN w.num / w.den END, im.mean, 3.5), 0.0), 5.0) AS prediction,
         CASE WHEN w.den IS NOT NULL AND w.den <> 0 THEN 'neighbors' WHEN im.mean IS NOT NULL THEN 'item_mean'
              ELSE 'default' END AS source
  FROM tp LEFT JOIN wsum w ON w.user_id = tp.user_id AND w.item_id = tp.item_id
  LEFT JOIN im ON im.item_id = tp.item_id
)
SELECT user_id, item_id, prediction, source FROM preds)
  UNION ALL
  SELECT 'lsh' AS model, user_id, item_id, source FROM (WITH rk AS (
  SELECT user_id, item_id, AVG(rating) AS rating
  FROM (SELECT DISTINCT user_id, item_id, rating, ts, loaded_at FROM ratings WHERE rating IS NOT NULL)
  GROUP BY user_id, item_id
), tp AS (
  SELECT DISTINCT user_id, item_id FROM test_pairs
), train AS (
  SELECT * FROM rk
  WHERE NOT EXISTS (SELECT 1 FROM tp WHERE tp.user_id = rk.user_id AND tp.item_id = rk.item_id)
), inter AS (SELECT DISTINCT user_id, item_id FROM train), hashes AS (
  SELECT s, (s * s * s * 1103515245 + 12345) % 2147483647 AS a, s * 1013904223 AS b FROM range(1, 9) t(s)
), sig AS (
  SELECT i.item_id, h.s, MIN((h.a * (i.user_id % 2147483647) + h.b) % 2147483647) AS v
  FROM inter i CROSS JOIN hashes h GROUP BY i.item_id, h.s
), bands AS (
  SELECT item_id, s % 4 AS band, list(v ORDER BY s) AS band_key FROM sig GROUP BY item_id, s % 4
), cand AS (
  SELECT x.item_id AS item_a, y.item_id AS item_b, COUNT(*) AS n_bands
  FROM bands x JOIN bands y ON x.band = y.band AND x.band_key = y.band_key AND x.item_id < y.item_id
  GROUP BY x.item_id, y.item_id
), sizes AS (
  SELECT item_id, COUNT(*) AS n FROM inter GROUP BY item_id
), common AS (
  SELECT c.item_a, c.item_b, COUNT(*) AS n_common
  FROM cand c JOIN inter x ON x.item_id = c.item_a JOIN inter y ON y.item_id = c.item_b AND y.user_id = x.user_id
  GROUP BY c.item_a, c.item_b
), scored AS (
  SELECT c.item_a, c.item_b, c.n_common * 1.0 / (sa.n + sb.n - c.n_common) AS similarity
  FROM common c JOIN sizes sa ON sa.item_id = c.item_a JOIN sizes sb ON sb.item_id = c.item_b
), sims AS (
  SELECT item_a, item_b, similarity FROM scored WHERE similarity >= 0.5
), dsim AS (
  SELECT item_a AS item_id, item_b AS neighbor_item, similarity FROM sims
  UNION ALL SELECT item_b, item_a, similarity FROM sims
), neigh AS (
  SELECT tp.user_id, tp.item_id, d.neighbor_item, d.similarity, tr.rating,
         ROW_NUMBER() OVER (PARTITION BY tp.user_id, tp.item_id ORDER BY d.similarity DESC, d.neighbor_item DESC) AS rn
  FROM tp JOIN dsim d ON d.item_id = tp.item_id
  JOIN train tr ON tr.user_id = tp.user_id AND tr.item_id = d.neighbor_item
), wsum AS (
  SELECT user_id, item_id, SUM(similarity * rating) AS num, SUM(ABS(similarity)) AS den
  FROM neigh  GROUP BY user_id, item_id
), im AS (
  SELECT item_id, AVG(rating) AS mean FROM train GROUP BY item_id
), preds AS (
  SELECT tp.user_id, tp.item_id,
         LEAST(GREATEST(COALESCE(CASE WHEN w.den <> 0 THEN w.num / w.den END, im.mean, 3.5), 0.0), 5.0) AS prediction,
         CASE WHEN w.den IS NOT NULL AND w.den <> 0 THEN 'neighbors' WHEN im.mean IS NOT NULL THEN 'item_mean'
              ELSE 'default' END AS source
  FROM tp LEFT JOIN wsum w ON w.user_id = tp.user_id AND w.item_id = tp.item_id
  LEFT JOIN im ON im.item_id = tp.item_id
)
SELECT user_id, item_id, prediction, source FROM preds)
) p LEFT JOIN rk USING (user_id, item_id)
GROUP BY p.model, p.source
