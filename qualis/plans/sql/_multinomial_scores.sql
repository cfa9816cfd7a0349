-- Smoothing-1 multinomial scores of every distinct validation question (null labels included).
-- 'İ' lowercases to 'i' + U+0307 under the full Unicode case mapping used by Spark and Python.
WITH sw AS (SELECT list(DISTINCT lower(word)) AS w FROM stop_words),
train AS (
    SELECT Y AS label,
           list_filter(regexp_extract_all(lower(replace(coalesce(Title, '') || ' ' || coalesce(Body, ''), 'İ', 'i' || chr(775))), '[a-z0-9_]+'),
                       lambda t: NOT list_contains(sw.w, t)) AS tokens
    FROM train_questions, sw WHERE Y IS NOT NULL),
labels AS (SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1) AS li, count(*) AS n FROM train GROUP BY label),
tt AS (SELECT label, unnest(tokens) AS term FROM train),
vocab AS (SELECT term, count(*) AS tf FROM tt GROUP BY term ORDER BY tf DESC, term LIMIT 262144),
cnt AS (SELECT label, term, count(*) AS c FROM tt WHERE term IN (SELECT term FROM vocab) GROUP BY ALL),
tc AS (SELECT label, sum(c) AS t FROM cnt GROUP BY label),
theta AS (
    SELECT l.li, v.term, ln(coalesce(cnt.c, 0) + 1.0) - ln(coalesce(tc.t, 0) + (SELECT count(*) FROM vocab)) AS lt
    FROM labels l CROSS JOIN vocab v
    LEFT JOIN cnt ON cnt.label = l.label AND cnt.term = v.term LEFT JOIN tc ON tc.label = l.label),
prior AS (SELECT label, li, ln((n + 1.0) / ((SELECT sum(n) FROM labels) + (SELECT count(*) FROM labels))) AS lp FROM labels),
vq AS (
    SELECT Id, any_value(Y) AS label, any_value(Title) AS Title, count(*) AS copies,
           any_value(list_filter(regexp_extract_all(lower(replace(coalesce(Title, '') || ' ' || coalesce(Body, ''), 'İ', 'i' || chr(775))), '[a-z0-9_]+'),
                                 lambda t: NOT list_contains(sw.w, t))) AS tokens
    FROM valid_questions, sw GROUP BY Id),
vt AS (SELECT Id, unnest(tokens) AS term FROM vq),
vs AS (SELECT vt.Id, th.li, sum(th.lt) AS s FROM vt JOIN theta th ON th.term = vt.term GROUP BY ALL),
sc AS (
    SELECT q.Id, p.li, p.label AS cls, p.lp + coalesce(vs.s, 0) AS score
    FROM vq q CROSS JOIN prior p LEFT JOIN vs ON vs.Id = q.Id AND vs.li = p.li),
agg AS (
    SELECT Id, list(score ORDER BY li) AS scores, max(score) AS m,
           arg_max(cls, [score, -li]) AS prediction, arg_max(li, [score, -li])::INTEGER AS prediction_index
    FROM sc GROUP BY Id)
SELECT q.Id, q.label, q.Title, q.copies, agg.prediction, agg.prediction_index, agg.scores,
       list_transform(agg.scores, lambda s: exp(s - agg.m) / list_sum(list_transform(agg.scores, lambda x: exp(x - agg.m)))) AS probabilities,
       (SELECT li FROM labels WHERE labels.label = q.label) AS label_index
FROM vq q JOIN agg USING (Id)
