-- item_neighbors
WITH rk AS (
  SELECT user_id, item_id, AVG(rating) AS rating
  FROM (SELECT DISTINCT user_id, item_id, rating, ts, loaded_at FROM ratings WHERE rating IS NOT NULL)
  GROUP BY user_id, item_id
), tp AS (
  SELECT DISTINCT user_id, item_id FROM test_pairs
), train AS (
  SELECT * FROM rk
  WHERE NOT EXISTS (SELECT 1 FROM tp WHERE tp.user_id = rk.user_id AND tp.item_id = rk.item_id)
), sl AS (
  SELECT line_id, line,
         list_transform(string_split(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), ','),
                        lambda f: regexp_replace(f, '^ +| +$', '', 'g')) AS f
  FROM similarity_lines
), slp AS (
  SELECT line_id, line, f,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS a,
         CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS b
  FROM sl
), slr AS (
  SELECT line_id, line, a, b, f,
         CASE WHEN len(f) <> 3 THEN 'field_count'
              WHEN a IS NULL OR b IS NULL THEN 'bad_id'
              WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'bad_similarity'
              WHEN a = b THEN 'self_pair' END AS reason
  FROM slp
), file_sims AS (
  SELECT LEAST(a, b) AS item_a, GREATEST(a, b) AS item_b, MAX(CAST(f[3] AS DOUBLE)) AS similarity
  FROM slr WHERE reason IS NULL GROUP BY 1, 2
), sims AS (SELECT * FROM file_sims), dsim AS (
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
SELECT user_id, item_id, neighbor_item, similarity, rating FROM neigh
