-- Unicode tokens minus exact (case-sensitive) stop words, joined by single spaces.
-- 'İ' lowercases to 'i' + U+0307 under the full Unicode case mapping used by Spark and Python.
WITH sw AS (SELECT list(DISTINCT word) AS w FROM stop_words),
q AS (
    SELECT DISTINCT 'train' AS split, Id, Title, Body, Y FROM train_questions
    UNION ALL SELECT DISTINCT 'valid', Id, Title, Body, Y FROM valid_questions)
SELECT split, Id,
       array_to_string(list_filter(string_split(regexp_replace(lower(replace(coalesce(Title, '') || ' ' || coalesce(Body, ''), 'İ', 'i' || chr(775))), '[^\p{L}\p{N}_]+', ' ', 'g'), ' '),
                                   lambda x: x <> '' AND NOT list_contains(sw.w, x)), ' ') AS text,
       Y AS label
FROM q, sw
