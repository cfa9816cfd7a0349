-- Labelled questions, share of high quality and accuracy of the smoothing-1 predictions per tag.
WITH p AS ({{_multinomial_scores}}),
q AS (
    SELECT 'train' AS split, Id, any_value(Tags) AS Tags, any_value(Y) AS Y FROM train_questions WHERE Y IS NOT NULL GROUP BY Id
    UNION ALL
    SELECT 'valid', Id, any_value(Tags), any_value(Y) FROM valid_questions WHERE Y IS NOT NULL GROUP BY Id),
t AS (SELECT split, Id, Y, unnest(list_distinct(regexp_extract_all(Tags, '<([^>]+)>', 1))) AS tag FROM q)
SELECT tag, count(*) AS questions, avg((t.Y = 'HQ')::INT) AS hq_share,
       count(*) FILTER (WHERE split = 'valid') AS tested,
       avg((p.prediction = t.Y)::INT) FILTER (WHERE split = 'valid') AS accuracy
FROM t LEFT JOIN p ON t.split = 'valid' AND p.Id = t.Id GROUP BY tag
