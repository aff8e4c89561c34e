-- jaccard_scores
WITH sl AS (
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
), inter AS (SELECT DISTINCT user_id, item_id FROM ratings), sizes AS (SELECT item_id, COUNT(*) AS n FROM inter GROUP BY item_id),
common AS (
  SELECT p.item_a, p.item_b, COUNT(*) AS n_common
  FROM file_sims p JOIN inter x ON x.item_id = p.item_a JOIN inter y ON y.item_id = p.item_b AND y.user_id = x.user_id
  GROUP BY 1, 2
)
SELECT p.item_a, p.item_b, COALESCE(c.n_common, 0) AS n_common,
       COALESCE(sa.n, 0) + COALESCE(sb.n, 0) - COALESCE(c.n_common, 0) AS n_union,
       CASE WHEN COALESCE(sa.n, 0) + COALESCE(sb.n, 0) - COALESCE(c.n_common, 0) > 0
            THEN COALESCE(c.n_common, 0) * 1.0 / (COALESCE(sa.n, 0) + COALESCE(sb.n, 0) - COALESCE(c.n_common, 0)) END AS similarity,
       p.similarity AS file_similarity
FROM file_sims p LEFT JOIN common c USING (item_a, item_b)
LEFT JOIN sizes sa ON sa.item_id = p.item_a LEFT JOIN sizes sb ON sb.item_id = p.item_b
