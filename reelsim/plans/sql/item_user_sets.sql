-- item_user_sets
SELECT item_id, list(DISTINCT user_id ORDER BY user_id) AS users, COUNT(DISTINCT user_id) AS n_users
FROM ratings GROUP BY item_id
