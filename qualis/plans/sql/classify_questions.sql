-- The tuned job: smoothing chosen by three-fold weighted F1, refit on all labelled training rows,
-- weighted metrics on labelled validation rows (repeats counted).
-- 'İ' lowercases to 'i' + U+0307 under the full Unicode case mapping used by Spark and Python.
WITH cv AS ({{tune_smoothing}}),
pick AS (SELECT smoothing AS a FROM cv WHERE chosen),
train AS ({{_ascii_train}}),
labels AS (SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1) AS li, count(*) AS n FROM train GROUP BY label),
tt AS (SELECT label, unnest(tokens) AS term FROM train),
vocab AS (SELECT term, count(*) AS tf FROM tt GROUP BY term ORDER BY tf DESC, term LIMIT 262144),
cnt AS (SELECT label, term, count(*) AS c FROM tt WHERE term IN (SELECT term FROM vocab) GROUP BY ALL),
tc AS (SELECT label, sum(c) AS t FROM cnt GROUP BY label),
theta AS (
    SELECT l.li, v.term,
           ln(coalesce(cnt.c, 0) + pick.a) - ln(coalesce(tc.t, 0) + (SELECT count(*) FROM vocab) * pick.a) AS lt
    FROM labels l CROSS JOIN vocab v CROSS JOIN pick
    LEFT JOIN cnt ON cnt.label = l.label AND cnt.term = v.term LEFT JOIN tc ON tc.label = l.label),
prior AS (
    SELECT label, li, ln(n + pick.a) - ln((SELECT sum(n) FROM labels) + (SELECT count(*) FROM labels) * pick.a) AS lp
    FROM labels, pick),
vdocs AS (
    SELECT row_number() OVER () AS rid, Y AS y,
           list_filter(regexp_extract_all(lower(replace(coalesce(Title, '') || ' ' || coalesce(Body, ''), 'İ', 'i' || chr(775))), '[a-z0-9_]+'),
                       lambda t: NOT list_contains(swl.w, t)) AS tokens
    FROM valid_questions, (SELECT list(DISTINCT lower(word)) AS w FROM stop_words) swl WHERE Y IS NOT NULL),
vt AS (SELECT rid, unnest(tokens) AS term FROM vdocs),
vs AS (SELECT vt.rid, th.li, sum(th.lt) AS s FROM vt JOIN theta th ON th.term = vt.term GROUP BY ALL),
sc AS (
    SELECT d.rid, d.y, p.li, p.label, p.lp + coalesce(vs.s, 0) AS score
    FROM vdocs d CROSS JOIN prior p LEFT JOIN vs ON vs.rid = d.rid AND vs.li = p.li),
pred AS (SELECT rid, any_value(y) AS y, arg_max(label, [score, -li]) AS p FROM sc GROUP BY rid),
conf AS (SELECT y, p, count(*) AS n FROM pred GROUP BY ALL),
cls AS (
    SELECT c, sum(s) AS s, sum(p) AS p, sum(tp) AS tp FROM (
        SELECT y AS c, n AS s, 0 AS p, CASE WHEN y = p THEN n ELSE 0 END AS tp FROM conf
        UNION ALL SELECT p, 0, n, 0 FROM conf) GROUP BY c),
tot AS (SELECT sum(s) AS t FROM cls)
SELECT (SELECT a FROM pick)::DOUBLE AS smoothing,
       sum(tp) / any_value(t) AS accuracy,
       sum(s * 2.0 * tp / (s + p)) / any_value(t) AS weighted_f1,
       sum(s * CASE WHEN p > 0 THEN tp * 1.0 / p ELSE 0 END) / any_value(t) AS weighted_precision,
       sum(CASE WHEN s > 0 THEN tp ELSE 0 END) * 1.0 / any_value(t) AS weighted_recall
FROM cls, tot WHERE s > 0 OR p > 0
