-- In-vocabulary term counts per question of both tables.
WITH v AS ({{frequency_vocabulary}}),
q AS ({{_ascii_questions}}),
t AS (SELECT split, Id, unnest(tokens) AS term FROM q)
SELECT t.split, t.Id, v.term_id, t.term, count(*)::INTEGER AS tf FROM t JOIN v USING (term) GROUP BY ALL
