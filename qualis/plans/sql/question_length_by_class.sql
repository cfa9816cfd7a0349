-- Rows, mean and largest token counts and mean characters per split and label.
-- 'İ' lowercases to 'i' + U+0307 under the full Unicode case mapping used by Spark and Python.
WITH r AS (
    SELECT 'train' AS split, Y, coalesce(Title, '') || ' ' || coalesce(Body, '') AS text FROM train_questions
    UNION ALL SELECT 'valid', Y, coalesce(Title, '') || ' ' || coalesce(Body, '') FROM valid_questions),
t AS (SELECT split, Y, len(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[a-z0-9_]+')) AS n, length(text) AS chars FROM r)
SELECT split, Y AS label, count(*) AS rows, avg(n) AS mean_tokens, max(n)::INTEGER AS max_tokens, avg(chars) AS mean_chars
FROM t GROUP BY split, Y
