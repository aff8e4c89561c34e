-- item_user_set_parts
WITH i AS (SELECT DISTINCT user_id, item_id FROM ratings),
p AS (SELECT item_id, CAST(CEIL(COUNT(*) / 10000) AS BIGINT) AS parts FROM i GROUP BY item_id)
SELECT item_id, ((user_id % parts) + parts) % parts AS part, LIST(user_id ORDER BY user_id) AS users, COUNT(*) AS n_users
FROM i JOIN p USING (item_id) GROUP BY ALL
