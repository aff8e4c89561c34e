-- ratings_per_user_distribution
SELECT k, COUNT(*) AS n_users
FROM (SELECT user_id, COUNT(DISTINCT item_id) AS k FROM ratings GROUP BY user_id) GROUP BY k
