-- Per class, the twenty terms whose probability most exceeds the mean of the other classes (smoothing 1).
WITH m AS ({{fit_multinomial_model}}),
k AS (SELECT count(DISTINCT label) AS k FROM m),
t AS (SELECT term, sum(exp(log_theta)) AS total FROM m GROUP BY term),
o AS (SELECT m.label, m.term, m.log_theta,
             m.log_theta - ln((t.total - exp(m.log_theta)) / greatest(k.k - 1, 1)) AS log_odds
      FROM m JOIN t USING (term), k),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY round(log_odds, 9) DESC, term) AS rank FROM o)
SELECT label, rank::INTEGER AS rank, term, log_theta, log_odds FROM r WHERE rank <= 20
