-- ROC area with the predicted class index as score and class index 0 as negative; ties count one half.
WITH s AS ({{_multinomial_scores}}),
v AS (SELECT prediction_index AS score, coalesce(label_index, -1) <> 0 AS pos, copies FROM s WHERE label IS NOT NULL),
p AS (SELECT score, sum(copies) AS n FROM v WHERE pos GROUP BY score),
q AS (SELECT score, sum(copies) AS n FROM v WHERE NOT pos GROUP BY score)
SELECT CASE WHEN (SELECT sum(n) FROM p) > 0 AND (SELECT sum(n) FROM q) > 0 THEN
           (SELECT sum(p.n * q.n * CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0 END)
            FROM p CROSS JOIN q) / ((SELECT sum(n) FROM p) * (SELECT sum(n) FROM q)) END AS area_under_roc
