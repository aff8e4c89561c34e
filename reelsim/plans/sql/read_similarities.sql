-- read_similarities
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
)
SELECT item_a, item_b, similarity FROM file_sims
