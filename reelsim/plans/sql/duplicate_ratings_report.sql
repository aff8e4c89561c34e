-- duplicate_ratings_report
WITH g AS (SELECT user_id, item_id, rating, ts, loaded_at, COUNT(*) AS c FROM ratings GROUP BY ALL),
k AS (SELECT user_id, item_id, COUNT(DISTINCT rating) AS nr FROM ratings GROUP BY user_id, item_id)
SELECT (SELECT SUM(c) FROM g) AS n_rows, (SELECT COUNT(*) FROM g) AS n_distinct_rows,
       (SELECT SUM(c) - COUNT(*) FROM g) AS n_repeated_copies, (SELECT COUNT(*) FROM k) AS n_keys,
       (SELECT COUNT(*) FROM k WHERE nr >= 2) AS n_conflicting_keys
