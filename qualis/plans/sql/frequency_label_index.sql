-- Training labels by row count descending, ties alphabetical.
SELECT Y AS label, (row_number() OVER (ORDER BY count(*) DESC, Y) - 1)::INTEGER AS label_index, count(*) AS n
FROM train_questions WHERE Y IS NOT NULL GROUP BY Y
