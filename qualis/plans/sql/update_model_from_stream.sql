-- The smoothing-1 model over the rows of both question tables together.
WITH train_questions AS (
    SELECT Id, Title, Body, Y FROM main.train_questions UNION ALL SELECT Id, Title, Body, Y FROM main.valid_questions)
SELECT * FROM ({{fit_multinomial_model}})
