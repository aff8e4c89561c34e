-- lsh_config_comparison
WITH truth AS (SELECT COUNT(*) AS n FROM (WITH inter AS (SELECT DISTINCT user_id, item_id FROM ratings), xsizes AS (
  SELECT item_id, COUNT(*) AS n FROM inter GROUP BY item_id
), xcommon AS (
  SELECT x.item_id AS item_a, y.item_id AS item_b, COUNT(*) AS n_common
  FROM inter x JOIN inter y ON x.user_id = y.user_id AND x.item_id < y.item_id
  GROUP BY x.item_id, y.item_id
), exact AS (
  SELECT c.item_a, c.item_b, c.n_common * 1.0 / (sa.n + sb.n - c.n_common) AS similarity, c.n_common
  FROM xcommon c JOIN xsizes sa ON sa.item_id = c.item_a JOIN xsizes sb ON sb.item_id = c.item_b
  WHERE c.n_common * 1.0 / (sa.n + sb.n - c.n_common) >= 0.5
)
SELECT item_a, item_b, similarity, n_common FROM exact)), s AS (
  SELECT 'affine_8x4' AS setting, (SELECT COUNT(*) FROM (WITH inter AS (SELECT DISTINCT user_id, item_id FROM ratings), hashes AS (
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
)
SELECT item_a, item_b FROM cand)) AS n_candidates, (SELECT COUNT(*) FROM (WITH inter AS (SELECT DISTINCT user_id, item_id FROM ratings), hashes AS (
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
)
SELECT item_a, item_b, similarity FROM scored WHERE similarity >= 0.5
)) AS n_found
  UNION ALL
  SELECT 'affine_10x10' AS setting, (SELECT COUNT(*) FROM (WITH inter AS (SELECT DISTINCT user_id, item_id FROM ratings), hashes AS (
  SELECT s, (s * s * s * 1103515245 + 12345) % 2147483647 AS a, s * 1013904223 AS b FROM range(1, 11) t(s)
), sig AS (
  SELECT i.item_id, h.s, MIN((h.a * (i.user_id % 2147483647) + h.b) % 2147483647) AS v
  FROM inter i CROSS JOIN hashes h GROUP BY i.item_id, h.s
), bands AS (
  SELECT item_id, s % 10 AS band, list(v ORDER BY s) AS band_key FROM sig GROUP BY item_id, s % 10
), cand AS (
  SELECT x.item_id AS item_a, y.item_id AS item_b, COUNT(*) AS n_bands
  FROM bands x JOIN bands y ON x.band = y.band AND x.band_key = y.band_key AND x.item_id < y.item_id
  GROUP BY x.item_id, y.item_id
)
SELECT item_a, item_b FROM cand)) AS n_candidates, (SELECT COUNT(*) FROM (WITH inter AS (SELECT DISTINCT user_id, item_id FROM ratings), hashes AS (
  SELECT s, (s * s * s * 1103515245 + 12345) % 2147483647 AS a, s * 1013904223 AS b FROM range(1, 11) t(s)
), sig AS (
  SELECT i.item_id, h.s, MIN((h.a * (i.user_id % 2147483647) + h.b) % 2147483647) AS v
  FROM inter i CROSS JOIN hashes h GROUP BY i.item_id, h.s
), bands AS (
  SELECT item_id, s % 10 AS band, list(v ORDER BY s) AS band_key FROM sig GROUP BY item_id, s % 10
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
)
SELECT item_a, item_b, similarity FROM scored WHERE similarity >= 0.5
)) AS n_found
  UNION ALL
  SELECT 'shift_8x4' AS setting, (SELECT COUNT(*) FROM (WITH inter AS (SELECT DISTINCT user_id, item_id FROM ratings), ranks AS (
  SELECT user_id, DENSE_RANK() OVER (ORDER BY user_id) - 1 AS x FROM (SELECT DISTINCT user_id FROM inter)
), sig AS (
  SELECT i.item_id, s.s, MIN((7 * r.x + 3 * s.s) % 671) AS v
  FROM inter i JOIN ranks r USING (user_id) CROSS JOIN range(1, 9) s(s) GROUP BY i.item_id, s.s
), bands AS (
  SELECT item_id, s % 4 AS band, list(v ORDER BY s) AS band_key FROM sig GROUP BY item_id, s % 4
), cand AS (
  SELECT x.item_id AS item_a, y.item_id AS item_b, COUNT(*) AS n_bands
  FROM bands x JOIN bands y ON x.band = y.band AND x.band_key = y.band_key AND x.item_id < y.item_id
  GROUP BY x.item_id, y.item_id
)
SELECT item_a, item_b FROM cand)) AS n_candidates, (SELECT COUNT(*) FROM (WITH inter AS (SELECT DISTINCT user_id, item_id FROM ratings), ranks AS (
  SELECT user_id, DENSE_RANK() OVER (ORDER BY user_id) - 1 AS x FROM (SELECT DISTINCT user_id FROM inter)
), sig AS (
  SELECT i.item_id, s.s, MIN((7 * r.x + 3 * s.s) % 671) AS v
  FROM inter i JOIN ranks r USING (user_id) CROSS JOIN range(1, 9) s(s) GROUP BY i.item_id, s.s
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
)
SELECT item_a, item_b, similarity FROM scored WHERE similarity >= 0.5
)) AS n_found
)
SELECT s.setting, s.n_candidates, s.n_found, s.n_found * 1.0 / NULLIF(truth.n, 0) AS recall
FROM s CROSS JOIN truth
