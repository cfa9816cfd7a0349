-- Accuracy and class-size-weighted F1, precision and recall of the Gaussian model on labelled validation rows.
WITH s AS ({{_gaussian_predictions}}),
conf AS (SELECT label AS y, prediction AS p, sum(copies) AS n FROM s WHERE label IS NOT NULL GROUP BY ALL),
cls AS (
    SELECT c, sum(s) AS s, sum(p) AS p, sum(tp) AS tp FROM (
        SELECT y AS c, n AS s, 0 AS p, CASE WHEN y = p THEN n ELSE 0 END AS tp FROM conf
        UNION ALL SELECT p, 0, n, 0 FROM conf) GROUP BY c),
tot AS (SELECT sum(s) AS t FROM cls)
SELECT sum(tp) / any_value(t) AS accuracy,
       sum(s * 2.0 * tp / (s + p)) / any_value(t) AS weighted_f1,
       sum(s * CASE WHEN p > 0 THEN tp * 1.0 / p ELSE 0 END) / any_value(t) AS weighted_precision,
       sum(CASE WHEN s > 0 THEN tp ELSE 0 END) * 1.0 / any_value(t) AS weighted_recall
FROM cls, tot WHERE s > 0 OR p > 0
