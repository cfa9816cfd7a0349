-- Rows, distinct ids and share of rows per split and label.
WITH r AS (SELECT 'train' AS split, Id, Y FROM train_questions UNION ALL SELECT 'valid', Id, Y FROM valid_questions),
g AS (SELECT split, Y AS label, count(*) AS rows, count(DISTINCT Id) AS distinct_ids FROM r GROUP BY split, Y)
SELECT split, label, rows, distinct_ids, rows / sum(rows) OVER (PARTITION BY split) AS share FROM g
