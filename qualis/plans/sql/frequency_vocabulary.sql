-- Training terms (stop words removed, labelled rows, repeats counted) by count descending, ties by term.
-- 'İ' lowercases to 'i' + U+0307 under the full Unicode case mapping used by Spark and Python.
WITH sw AS (SELECT list(DISTINCT lower(word)) AS w FROM stop_words),
docs AS (
    SELECT row_number() OVER () AS rid,
           list_filter(regexp_extract_all(lower(replace(coalesce(Title, '') || ' ' || coalesce(Body, ''), 'İ', 'i' || chr(775))), '[a-z0-9_]+'),
                       lambda t: NOT list_contains(sw.w, t)) AS tokens
    FROM train_questions, sw WHERE Y IS NOT NULL),
t AS (SELECT rid, unnest(tokens) AS term FROM docs),
c AS (SELECT term, count(*) AS tf, count(DISTINCT rid) AS df FROM t GROUP BY term)
SELECT (row_number() OVER (ORDER BY tf DESC, term) - 1)::INTEGER AS term_id, term, tf, df
FROM c ORDER BY tf DESC, term LIMIT 262144
