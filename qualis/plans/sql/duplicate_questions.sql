-- Ids stored more than once and whether all their rows are identical.
WITH r AS (SELECT 'train' AS split, * FROM train_questions UNION ALL SELECT 'valid', * FROM valid_questions)
SELECT split, Id, count(*) AS copies,
       count(DISTINCT (Id, Title, Body, Tags, CreationDate, Y)) = 1 AS same
FROM r GROUP BY split, Id HAVING count(*) > 1
