-- Support, predictions, hits, precision, recall, F1 and weight per training label.
WITH s AS ({{_multinomial_scores}}),
labels AS (SELECT DISTINCT Y AS label FROM train_questions WHERE Y IS NOT NULL),
v AS (SELECT * FROM s WHERE label IS NOT NULL),
k AS (
    SELECT l.label,
           coalesce((SELECT sum(copies) FROM v WHERE v.label = l.label), 0)::BIGINT AS support,
           coalesce((SELECT sum(copies) FROM v WHERE v.prediction = l.label), 0)::BIGINT AS predicted,
           coalesce((SELECT sum(copies) FROM v WHERE v.label = l.label AND v.prediction = l.label), 0)::BIGINT AS tp
    FROM labels l)
SELECT label, support, predicted, tp,
       CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
       CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall,
       CASE WHEN support + predicted > 0 THEN 2 * tp / (support + predicted) ELSE 0 END AS f1,
       support / (SELECT sum(copies) FROM v) AS weight
FROM k
