-- user_item_sets
SELECT user_id, list(DISTINCT item_id ORDER BY item_id) AS items, COUNT(DISTINCT item_id) AS n_items
FROM ratings GROUP BY user_id
