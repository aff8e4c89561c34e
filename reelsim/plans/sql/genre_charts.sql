-- genre_charts
WITH k AS (
  SELECT user_id, item_id, AVG(rating) AS rating
  FROM (SELECT DISTINCT user_id, item_id, rating, ts, loaded_at FROM ratings WHERE rating IS NOT NULL) GROUP BY user_id, item_id
), t AS (
  SELECT item_id, COUNT(*) AS n, SUM(rating) AS s FROM k GROUP BY item_id
), scored AS (
  SELECT item_id, n, ROUND((s + 10 * (SELECT AVG(rating) FROM k)) / (n + 10), 6) AS score FROM t
), named AS (
  SELECT item_id, title, UNNEST(list_distinct(list_transform(string_split(genres, '|'), lambda g: lower(trim(g))))) AS genre FROM movies
), ranked AS (
  SELECT genre, ROW_NUMBER() OVER (PARTITION BY genre ORDER BY score DESC, n DESC, item_id) AS position, item_id, title, n AS n_ratings, score
  FROM named JOIN scored USING (item_id) WHERE genre <> ''
)
SELECT * FROM ranked WHERE position <= 10
