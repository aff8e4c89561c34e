-- entity_counts
SELECT (SELECT COUNT(*) FROM ratings) AS n_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings WHERE rating IS NOT NULL)) AS n_keys,
       (SELECT COUNT(DISTINCT user_id) FROM ratings) AS n_users,
       (SELECT COUNT(DISTINCT item_id) FROM ratings) AS n_items
