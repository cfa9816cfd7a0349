-- Distinct question ids per creation day and class.
SELECT CAST(CreationDate AS DATE) AS day, Y AS label, count(DISTINCT Id) AS n FROM train_questions GROUP BY ALL
