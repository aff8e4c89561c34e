-- latest_ratings
WITH v AS (SELECT DISTINCT user_id, item_id, rating, ts, loaded_at FROM ratings WHERE rating IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, item_id
        ORDER BY ts DESC NULLS LAST, loaded_at DESC, rating DESC) AS rn,
        COUNT(*) OVER (PARTITION BY user_id, item_id) AS n_versions FROM v)
SELECT user_id, item_id, rating, ts, loaded_at, n_versions FROM r WHERE rn = 1
