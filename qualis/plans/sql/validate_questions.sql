-- Questions with a missing text part, a missing or unknown class, or a repeated id.
WITH r AS (SELECT 'train' AS split, * FROM train_questions UNION ALL SELECT 'valid', * FROM valid_questions),
g AS (
    SELECT split, Id,
           bool_or(Title IS NULL) AS null_title, bool_or(Body IS NULL) AS null_body,
           bool_or(coalesce(Title, '') = '' AND coalesce(Body, '') = '') AS empty_text,
           bool_or(Y IS NULL OR Y NOT IN ('HQ', 'LQ_EDIT', 'LQ_CLOSE')) AS bad_label,
           count(*) > 1 AS repeated
    FROM r GROUP BY split, Id)
SELECT * FROM g WHERE null_title OR null_body OR empty_text OR bad_label OR repeated
