-- Smoothing-1 class priors and per-class log term probabilities over the frequency vocabulary.
WITH train AS ({{_ascii_train}}),
labels AS (SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INTEGER AS label_index, count(*) AS n FROM train GROUP BY label),
tt AS (SELECT label, unnest(tokens) AS term FROM train),
vocab AS (SELECT term, count(*) AS tf FROM tt GROUP BY term ORDER BY tf DESC, term LIMIT 262144),
cnt AS (SELECT label, term, count(*) AS c FROM tt WHERE term IN (SELECT term FROM vocab) GROUP BY ALL),
tc AS (SELECT label, sum(c) AS t FROM cnt GROUP BY label)
SELECT l.label, l.label_index, v.term, coalesce(cnt.c, 0)::BIGINT AS count,
       ln((l.n + 1.0) / ((SELECT sum(n) FROM labels) + (SELECT count(*) FROM labels))) AS log_prior,
       ln(coalesce(cnt.c, 0) + 1.0) - ln(coalesce(tc.t, 0) + (SELECT count(*) FROM vocab)) AS log_theta
FROM labels l CROSS JOIN vocab v
LEFT JOIN cnt ON cnt.label = l.label AND cnt.term = v.term LEFT JOIN tc ON tc.label = l.label
