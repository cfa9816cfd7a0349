-- Questions older than the latest question with a smaller id, with the lag in seconds.
WITH q AS (
    SELECT DISTINCT 'train' AS split, Id, CreationDate FROM train_questions
    UNION ALL SELECT DISTINCT 'valid', Id, CreationDate FROM valid_questions),
m AS (SELECT *, max(CreationDate) OVER (ORDER BY Id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM q)
SELECT split, Id, CreationDate, epoch_us(latest - CreationDate) / 1e6 AS lag_s FROM m WHERE latest > CreationDate
