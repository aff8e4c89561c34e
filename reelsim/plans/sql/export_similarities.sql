-- export_similarities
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


SELECT ROW_NUMBER() OVER (ORDER BY item_a, item_b) AS line_no,
       CAST(item_a AS VARCHAR) || ', ' || CAST(item_b AS VARCHAR) || ', ' || CAST(similarity AS VARCHAR) AS line
FROM scored WHERE similarity >= 0.5
