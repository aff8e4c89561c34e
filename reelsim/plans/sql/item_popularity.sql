-- item_popularity
WITH inter AS (SELECT DISTINCT user_id, item_id FROM ratings),
c AS (SELECT item_id, COUNT(*) AS n_raters FROM inter GROUP BY item_id)
SELECT item_id, n_raters, n_raters * 1.0 / (SELECT COUNT(*) FROM inter) AS share,
       ROW_NUMBER() OVER (ORDER BY n_raters DESC, item_id ASC) AS rank
FROM c
