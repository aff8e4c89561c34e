-- validate_ratings
WITH numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, item_id, rating, ts, loaded_at) AS copy_no FROM ratings
), checked AS (
  SELECT n.*, CASE WHEN rating IS NULL THEN 'null_rating'
       WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'off_scale'
       WHEN NOT EXISTS (SELECT 1 FROM movies m WHERE m.item_id = n.item_id) THEN 'unknown_item'
       WHEN ts IS NULL THEN 'null_ts'
       WHEN copy_no > 1 THEN 'repeated_row' END AS reason
  FROM numbered n
)
SELECT user_id, item_id, rating, ts, loaded_at, reason FROM checked WHERE reason IS NOT NULL
