-- Texts shared by two or more distinct ids across both tables.
WITH q AS (
    SELECT DISTINCT 'train' AS split, Id, Y, coalesce(Title, '') || ' ' || coalesce(Body, '') AS text FROM train_questions
    UNION ALL SELECT DISTINCT 'valid', Id, Y, coalesce(Title, '') || ' ' || coalesce(Body, '') FROM valid_questions),
g AS (
    SELECT text, list_sort(list(DISTINCT Id)) AS ids, list_sort(list(DISTINCT split)) AS splits,
           list_sort(list(DISTINCT Y) FILTER (WHERE Y IS NOT NULL)) AS labels
    FROM q GROUP BY text)
SELECT ids[1] AS first_id, ids, splits, coalesce(labels, []) AS labels, len(coalesce(labels, [])) > 1 AS conflict
FROM g WHERE len(ids) > 1
