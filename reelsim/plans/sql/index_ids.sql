-- index_ids
SELECT 'user' AS kind, user_id AS id, DENSE_RANK() OVER (ORDER BY user_id) - 1 AS idx
FROM (SELECT DISTINCT user_id FROM ratings)
UNION ALL
SELECT 'item', item_id, DENSE_RANK() OVER (ORDER BY item_id) - 1 FROM (SELECT DISTINCT item_id FROM ratings)
