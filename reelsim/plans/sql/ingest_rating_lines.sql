-- ingest_rating_lines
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
), v AS (SELECT DISTINCT user_id, item_id, rating, ts FROM accepted)
SELECT v.user_id, v.item_id, AVG(v.rating) AS rating, MAX(v.ts) AS ts,
       (SELECT COUNT(*) FROM accepted a WHERE a.user_id = v.user_id AND a.item_id = v.item_id) AS n_lines
FROM v GROUP BY v.user_id, v.item_id
