-- One row per (split, Id): Title || ' ' || Body with nulls as empty, and the class label.
SELECT DISTINCT 'train' AS split, Id, coalesce(Title, '') || ' ' || coalesce(Body, '') AS text, Y AS label FROM train_questions
UNION ALL
SELECT DISTINCT 'valid', Id, coalesce(Title, '') || ' ' || coalesce(Body, ''), Y FROM valid_questions
