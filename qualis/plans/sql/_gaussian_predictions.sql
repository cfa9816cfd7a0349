-- Gaussian predictions of every distinct validation question, with its number of stored copies.
WITH m AS ({{fit_gaussian_question_model}}),
base AS (SELECT class_index, any_value(label) AS label, ln(any_value(prior)) - 0.5 * sum(ln(variance) + mean * mean / variance) AS b
         FROM m GROUP BY class_index),
q AS (SELECT Id, any_value(label) AS label, count(*) AS copies, any_value(tokens) AS tokens
      FROM ({{_unicode_rows}}) WHERE split = 'valid' GROUP BY Id),
x AS (SELECT Id, term, count(*)::DOUBLE AS x FROM (SELECT Id, unnest(tokens) AS term FROM q) GROUP BY ALL),
d AS (SELECT x.Id, m.class_index, sum((x.x * x.x - 2 * x.x * m.mean) / m.variance) AS qsum
      FROM x JOIN m ON m.term = x.term GROUP BY ALL),
sc AS (SELECT q.Id, b.class_index, b.label AS cls, b.b - 0.5 * coalesce(d.qsum, 0) AS score
       FROM q CROSS JOIN base b LEFT JOIN d ON d.Id = q.Id AND d.class_index = b.class_index)
SELECT q.Id, q.label, q.copies, arg_max(sc.cls, [sc.score, -sc.class_index]) AS prediction,
       arg_max(sc.class_index, [sc.score, -sc.class_index])::INTEGER AS prediction_index
FROM q JOIN sc USING (Id) GROUP BY q.Id, q.label, q.copies
