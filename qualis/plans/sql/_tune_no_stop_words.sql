-- Three-fold cross-validation (with no stop words removed) of multinomial smoothing by weighted F1.
-- fold = first 8 hex digits of md5('fold:' || Id) mod 3; vocabulary and label
-- index are fitted once on all labelled training rows.
-- 'İ' lowercases to 'i' + U+0307 under the full Unicode case mapping used by Spark and Python.
WITH sw AS (SELECT []::VARCHAR[] AS w),
train AS (
    SELECT Id, Y AS label, row_number() OVER () AS rid,
           (('0x' || substr(md5('fold:' || Id::varchar), 1, 8))::bigint % 3)::int AS fold,
           list_filter(regexp_extract_all(lower(replace(coalesce(Title, '') || ' ' || coalesce(Body, ''), 'İ', 'i' || chr(775))), '[a-z0-9_]+'),
                       lambda t: NOT list_contains(sw.w, t)) AS tokens
    FROM train_questions, sw WHERE Y IS NOT NULL),
labels AS (SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1) AS li FROM train GROUP BY label),
tt AS (SELECT fold, label, rid, unnest(tokens) AS term FROM train),
vocab AS (SELECT term, count(*) AS tf FROM tt GROUP BY term ORDER BY tf DESC, term LIMIT 262144),
vsize AS (SELECT count(*) AS v FROM vocab),
ksize AS (SELECT count(*) AS k FROM labels),
grid AS (SELECT unnest([0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS a),
folds AS (SELECT unnest([0, 1, 2]) AS f),
cnt AS (SELECT f, label, term, count(*) AS c FROM tt, folds WHERE tt.fold <> f AND term IN (SELECT term FROM vocab) GROUP BY ALL),
tc AS (SELECT f, label, sum(c) AS t FROM cnt GROUP BY ALL),
nc AS (SELECT f, label, count(*) AS n FROM train, folds WHERE fold <> f GROUP BY ALL),
ntot AS (SELECT f, sum(n) AS n FROM nc GROUP BY f),
theta AS (
    SELECT fo.f, g.a, l.li, v.term,
           ln(coalesce(cnt.c, 0) + g.a) - ln(coalesce(tc.t, 0) + vsize.v * g.a) AS lt
    FROM folds fo CROSS JOIN grid g CROSS JOIN labels l CROSS JOIN vocab v CROSS JOIN vsize
    LEFT JOIN cnt ON cnt.f = fo.f AND cnt.label = l.label AND cnt.term = v.term
    LEFT JOIN tc ON tc.f = fo.f AND tc.label = l.label),
prior AS (
    SELECT fo.f, g.a, l.li, l.label,
           ln(coalesce(nc.n, 0) + g.a) - ln(ntot.n + ksize.k * g.a) AS lp
    FROM folds fo CROSS JOIN grid g CROSS JOIN labels l CROSS JOIN ksize
    LEFT JOIN nc ON nc.f = fo.f AND nc.label = l.label JOIN ntot ON ntot.f = fo.f),
vt AS (SELECT fold AS f, rid, unnest(tokens) AS term FROM train),
vs AS (SELECT vt.rid, th.a, th.li, sum(th.lt) AS s FROM vt JOIN theta th ON th.f = vt.f AND th.term = vt.term GROUP BY ALL),
sc AS (
    SELECT d.rid, d.fold, d.label AS y, p.a, p.li, p.label, p.lp + coalesce(vs.s, 0) AS score
    FROM train d JOIN prior p ON p.f = d.fold
    LEFT JOIN vs ON vs.rid = d.rid AND vs.a = p.a AND vs.li = p.li),
pred AS (SELECT rid, a, any_value(fold) AS fold, any_value(y) AS y, arg_max(label, [score, -li]) AS p FROM sc GROUP BY rid, a),
conf AS (SELECT a, fold, y, p, count(*) AS n FROM pred GROUP BY ALL),
cls AS (
    SELECT a, fold, c, sum(s) AS s, sum(p) AS p, sum(tp) AS tp FROM (
        SELECT a, fold, y AS c, n AS s, 0 AS p, CASE WHEN y = p THEN n ELSE 0 END AS tp FROM conf
        UNION ALL SELECT a, fold, p, 0, n, 0 FROM conf) GROUP BY ALL),
f1 AS (SELECT a, fold, sum(s * 2.0 * tp / (s + p)) / sum(s) AS f1 FROM cls WHERE s + p > 0 GROUP BY ALL),
wide AS (
    SELECT a AS smoothing,
           max(f1) FILTER (WHERE fold = 0) AS f1_fold0,
           max(f1) FILTER (WHERE fold = 1) AS f1_fold1,
           max(f1) FILTER (WHERE fold = 2) AS f1_fold2
    FROM f1 GROUP BY a),
m AS (SELECT *, (f1_fold0 + f1_fold1 + f1_fold2) / 3 AS mean_f1 FROM wide)
SELECT smoothing::DOUBLE AS smoothing, f1_fold0, f1_fold1, f1_fold2, mean_f1,
       m.smoothing = (SELECT arg_max(smoothing, [mean_f1, -smoothing]) FROM m) AS chosen
FROM m ORDER BY smoothing
