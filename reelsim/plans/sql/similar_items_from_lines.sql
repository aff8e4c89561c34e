-- similar_items_from_lines
WITH rl0 AS (
  SELECT file_name, line_no, line,
         CASE WHEN line_no = 1 AND starts_with(regexp_replace(line, '\r$', ''), chr(65279))
              THEN substr(regexp_replace(line, '\r$', ''), 2) ELSE regexp_replace(line, '\r$', '') END AS txt
  FROM rating_lines
), rl1 AS (
  SELECT *, list_transform(regexp_extract_all(',' || txt, ',([ \t]*"(?:[^"]|"")*"[ \t]*|[^,]*)', 1),
              lambda x: CASE WHEN regexp_full_match(regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g'), '".*"')
                             THEN replace(regexp_extract(regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g'), '^"(.*)"$', 1), '""', '"')
                             ELSE regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g') END) AS f
  FROM rl0
), firsts AS (
  SELECT file_name, txt AS first_txt,
         NOT COALESCE(regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL, FALSE) AS has_header
  FROM rl1 WHERE line_no = 1
), rl2 AS (
  SELECT r.*, COALESCE(fi.has_header, FALSE) AS has_header,
         (COALESCE(fi.has_header, FALSE) AND r.txt = fi.first_txt) OR regexp_full_match(r.txt, '[ \t\n\f\r\x0B]*') AS skipped,
         CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS u,
         CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS i
  FROM rl1 r LEFT JOIN firsts fi USING (file_name)
), classified AS (
  SELECT *, CASE WHEN skipped THEN NULL
                 WHEN len(f) < 3 THEN 'field_count'
                 WHEN u IS NULL OR i IS NULL THEN 'bad_id'
                 WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_rating' END AS reason
  FROM rl2
), accepted AS (
  SELECT file_name, line_no, u AS user_id, i AS item_id, CAST(f[3] AS DOUBLE) AS rating,
         CASE WHEN len(f) >= 4 AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
              THEN to_timestamp(CAST(f[4] AS BIGINT)) END AS ts
  FROM classified WHERE NOT skipped AND reason IS NULL
), inter AS (SELECT DISTINCT user_id, item_id FROM accepted), hashes AS (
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
