-- Occurrences of each ASCII token over all stored training rows.
-- 'İ' lowercases to 'i' + U+0307 under the full Unicode case mapping used by Spark and Python.
SELECT term, count(*) AS count FROM (
    SELECT unnest(regexp_extract_all(lower(replace(coalesce(Title, '') || ' ' || coalesce(Body, ''), 'İ', 'i' || chr(775))), '[a-z0-9_]+')) AS term
    FROM train_questions)
GROUP BY term
