-- ASCII tokens minus stop words (compared ignoring case), order and repeats kept.
-- 'İ' lowercases to 'i' + U+0307 under the full Unicode case mapping used by Spark and Python.
WITH sw AS (SELECT list(DISTINCT lower(word)) AS w FROM stop_words),
q AS (
    SELECT DISTINCT 'train' AS split, Id, Title, Body FROM train_questions
    UNION ALL SELECT DISTINCT 'valid', Id, Title, Body FROM valid_questions)
SELECT split, Id,
       list_filter(regexp_extract_all(lower(replace(coalesce(Title, '') || ' ' || coalesce(Body, ''), 'İ', 'i' || chr(775))), '[a-z0-9_]+'),
                   lambda t: NOT list_contains(sw.w, t)) AS tokens
FROM q, sw
