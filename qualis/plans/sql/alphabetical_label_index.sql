-- Sorted training labels numbered from 0, applied to every question of both tables.
WITH idx AS (SELECT Y AS label, (row_number() OVER (ORDER BY Y) - 1)::INTEGER AS label_index
             FROM (SELECT DISTINCT Y FROM train_questions WHERE Y IS NOT NULL)),
q AS (SELECT DISTINCT 'train' AS split, Id, Y FROM train_questions
      UNION ALL SELECT DISTINCT 'valid', Id, Y FROM valid_questions)
SELECT q.split, q.Id, q.Y AS label, idx.label_index FROM q LEFT JOIN idx ON idx.label = q.Y
