-- Every distinct cleaned Unicode training term (two or more characters) in code-point order.
-- 'İ' lowercases to 'i' + U+0307 under the full Unicode case mapping used by Spark and Python.
WITH sw AS (SELECT list(DISTINCT word) AS w FROM stop_words),
docs AS (
    SELECT row_number() OVER () AS rid,
           list_filter(string_split(regexp_replace(lower(replace(coalesce(Title, '') || ' ' || coalesce(Body, ''), 'İ', 'i' || chr(775))), '[^\p{L}\p{N}_]+', ' ', 'g'), ' '),
                       lambda x: length(x) >= 2 AND NOT list_contains(sw.w, x)) AS tokens
    FROM train_questions, sw WHERE Y IS NOT NULL),
t AS (SELECT rid, unnest(tokens) AS term FROM docs),
c AS (SELECT term, count(*) AS tf, count(DISTINCT rid) AS df FROM t GROUP BY term)
SELECT (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_id, term, tf, df FROM c
