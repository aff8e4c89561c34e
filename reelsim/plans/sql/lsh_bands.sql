-- lsh_bands
WITH inter AS (SELECT DISTINCT user_id, item_id FROM ratings), hashes AS (
  SELECT s, (s * s * s * 1103515245 + 12345) % 2147483647 AS a, s * 1013904223 AS b FROM range(1, 9) t(s)
), sig AS (
  SELECT i.item_id, h.s, MIN((h.a * (i.user_id % 2147483647) + h.b) % 2147483647) AS v
  FROM inter i CROSS JOIN hashes h GROUP BY i.item_id, h.s
)
SELECT item_id, CAST(s % 4 AS INTEGER) AS band, list(v ORDER BY s) AS band_key FROM sig GROUP BY item_id, s % 4
