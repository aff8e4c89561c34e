-- rating_value_counts
SELECT rating, COUNT(*) AS n_rows,
       CASE WHEN rating IS NULL THEN NULL ELSE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) END AS on_scale
FROM ratings GROUP BY rating
