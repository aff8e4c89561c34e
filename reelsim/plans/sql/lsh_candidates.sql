-- lsh_candidates
WITH inter AS (SELECT DISTINCT user_id, item_id FROM ratings), hashes AS (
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
SELECT item_a, item_b, CAST(n_bands AS INTEGER) AS n_bands FROM cand
