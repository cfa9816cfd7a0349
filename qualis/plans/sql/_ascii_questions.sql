-- One row per (split, Id) of both tables with stop-word-filtered ASCII tokens.
-- 'İ' lowercases to 'i' + U+0307 under the full Unicode case mapping used by Spark and Python.
SELECT split, Id, Y,
       list_filter(regexp_extract_all(lower(replace(coalesce(Title, '') || ' ' || coalesce(Body, ''), 'İ', 'i' || chr(775))), '[a-z0-9_]+'),
                   lambda t: NOT list_contains(swl.w, t)) AS tokens
FROM (SELECT DISTINCT 'train' AS split, Id, Title, Body, Y FROM train_questions
      UNION ALL SELECT DISTINCT 'valid', Id, Title, Body, Y FROM valid_questions),
     (SELECT list(DISTINCT lower(word)) AS w FROM stop_words) swl
