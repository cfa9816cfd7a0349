-- Every stored row of both tables with second-profile tokens: Unicode words, exact stop words, two or more characters.
-- 'İ' lowercases to 'i' + U+0307 under the full Unicode case mapping used by Spark and Python.
SELECT row_number() OVER () AS rid, split, Id, Y AS label,
       list_filter(string_split(regexp_replace(lower(replace(coalesce(Title, '') || ' ' || coalesce(Body, ''), 'İ', 'i' || chr(775))), '[^\p{L}\p{N}_]+', ' ', 'g'), ' '),
                   lambda x: length(x) >= 2 AND NOT list_contains(swe.w, x)) AS tokens
FROM (SELECT 'train' AS split, * FROM train_questions UNION ALL SELECT 'valid', * FROM valid_questions),
     (SELECT list(DISTINCT word) AS w FROM stop_words) swe
