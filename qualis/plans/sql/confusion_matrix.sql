-- Labelled validation rows (repeats counted) by true and predicted class, all label pairs.
WITH s AS ({{_multinomial_scores}}),
labels AS (SELECT DISTINCT Y AS label FROM train_questions WHERE Y IS NOT NULL),
c AS (SELECT label, prediction, sum(copies) AS n FROM s WHERE label IS NOT NULL GROUP BY ALL)
SELECT a.label, b.label AS prediction, coalesce(c.n, 0)::BIGINT AS n
FROM labels a CROSS JOIN labels b LEFT JOIN c ON c.label = a.label AND c.prediction = b.label
