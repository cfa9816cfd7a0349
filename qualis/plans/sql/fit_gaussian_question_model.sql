-- Gaussian Naive Bayes over term counts of labelled training rows (repeats counted); absent terms count 0.
WITH r AS (SELECT * FROM ({{_unicode_rows}}) WHERE split = 'train' AND label IS NOT NULL),
x AS (SELECT rid, label, term, count(*)::DOUBLE AS x FROM (SELECT rid, label, unnest(tokens) AS term FROM r) GROUP BY ALL),
labels AS (SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS class_index, count(*) AS n FROM r GROUP BY label),
total AS (SELECT count(*)::DOUBLE AS n_all FROM r),
vocab AS (SELECT DISTINCT term FROM x),
s AS (SELECT label, term, sum(x) AS s1, sum(x * x) AS s2 FROM x GROUP BY ALL),
overall AS (SELECT term, sum(s1) AS a1, sum(s2) AS a2 FROM s GROUP BY term),
eps AS (SELECT 1e-9 * max(a2 / n_all - (a1 / n_all) * (a1 / n_all)) AS eps FROM overall, total)
SELECT l.label, l.class_index, v.term, l.n / total.n_all AS prior,
       coalesce(s.s1, 0) / l.n AS mean,
       coalesce(s.s2, 0) / l.n - (coalesce(s.s1, 0) / l.n) * (coalesce(s.s1, 0) / l.n) + eps.eps AS variance
FROM labels l CROSS JOIN vocab v CROSS JOIN total CROSS JOIN eps
LEFT JOIN s ON s.label = l.label AND s.term = v.term
