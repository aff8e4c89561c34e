-- exact_similar_items
WITH inter AS (SELECT DISTINCT user_id, item_id FROM ratings), xsizes AS (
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
SELECT item_a, item_b, similarity, n_common FROM exact
