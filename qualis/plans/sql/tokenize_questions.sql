-- Lowercase ASCII word tokens per question.
-- 'İ' lowercases to 'i' + U+0307 under the full Unicode case mapping used by Spark and Python.
WITH q AS (
    SELECT DISTINCT 'train' AS split, Id, Title, Body FROM train_questions
    UNION ALL SELECT DISTINCT 'valid', Id, Title, Body FROM valid_questions)
SELECT split, Id, regexp_extract_all(lower(replace(coalesce(Title, '') || ' ' || coalesce(Body, ''), 'İ', 'i' || chr(775))), '[a-z0-9_]+') AS tokens FROM q
