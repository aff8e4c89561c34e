-- read_interactions
SELECT DISTINCT user_id, item_id FROM ratings
