-- Lowercase, each run of characters other than letters, numbers and underscore becomes one space.
-- 'İ' lowercases to 'i' + U+0307 under the full Unicode case mapping used by Spark and Python.
WITH q AS (
    SELECT DISTINCT 'train' AS split, Id, Title, Body FROM train_questions
    UNION ALL SELECT DISTINCT 'valid', Id, Title, Body FROM valid_questions)
SELECT split, Id, regexp_replace(lower(replace(coalesce(Title, '') || ' ' || coalesce(Body, ''), 'İ', 'i' || chr(775))), '[^\p{L}\p{N}_]+', ' ', 'g') AS text FROM q
