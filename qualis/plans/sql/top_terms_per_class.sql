-- The twenty most frequent vocabulary terms per class with their share of the class's tokens.
WITH m AS ({{fit_multinomial_model}}),
tot AS (SELECT label, sum(count) AS t FROM m GROUP BY label),
r AS (SELECT label, term, count, row_number() OVER (PARTITION BY label ORDER BY count DESC, term) AS rank FROM m WHERE count > 0)
SELECT r.label, r.rank::INTEGER AS rank, r.term, r.count, r.count / tot.t AS share
FROM r JOIN tot USING (label) WHERE r.rank <= 20
