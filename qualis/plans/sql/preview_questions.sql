-- The twenty training questions with the smallest Ids.
SELECT DISTINCT Id, Title, Body, Tags, CreationDate, Y FROM train_questions ORDER BY Id LIMIT 20
