-- 70/30 split of training ids by the first 8 hex digits of md5('1234:' || Id).
SELECT Id, CASE WHEN ('0x' || substr(md5('1234:' || Id::VARCHAR), 1, 8))::BIGINT % 100 < 70 THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT Id FROM train_questions)
