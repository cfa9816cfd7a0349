-- Per validation question not predicted 'HQ': the five terms whose weight against 'HQ' is largest.
WITH model AS MATERIALIZED ({{fit_multinomial_model}}),
p AS (SELECT Id, prediction FROM ({{_multinomial_scores}}) WHERE prediction <> 'HQ'),
w AS (SELECT Id, unnest(tokens) AS term FROM ({{_ascii_questions}}) WHERE split = 'valid'),
c AS (SELECT Id, term, count(*) AS count FROM w GROUP BY ALL),
s AS (
    SELECT c.Id, p.prediction, c.term, c.count, round(c.count * (m.log_theta - h.log_theta), 6) AS weight
    FROM c JOIN p USING (Id) JOIN model m ON m.term = c.term AND m.label = p.prediction
    JOIN model h ON h.term = c.term AND h.label = 'HQ'),
r AS (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY weight DESC, term) AS rank FROM s WHERE weight > 0)
SELECT Id, rank, prediction, term, count, weight FROM r WHERE rank <= 5
