-- Labelled training rows (repeats kept) with stop-word-filtered ASCII tokens; rid numbers the stored rows.
-- 'İ' lowercases to 'i' + U+0307 under the full Unicode case mapping used by Spark and Python.
SELECT row_number() OVER () AS rid, Id, Y AS label,
       list_filter(regexp_extract_all(lower(replace(coalesce(Title, '') || ' ' || coalesce(Body, ''), 'İ', 'i' || chr(775))), '[a-z0-9_]+'),
                   lambda t: NOT list_contains(swl.w, t)) AS tokens
FROM train_questions, (SELECT list(DISTINCT lower(word)) AS w FROM stop_words) swl WHERE Y IS NOT NULL
