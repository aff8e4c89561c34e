-- late_ratings
SELECT user_id, item_id, rating, ts, loaded_at,
       CAST(FLOOR((epoch_us(loaded_at) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM (SELECT DISTINCT user_id, item_id, rating, ts, loaded_at FROM ratings)
WHERE ts IS NOT NULL AND epoch_us(loaded_at) - epoch_us(ts) > 86400000000
