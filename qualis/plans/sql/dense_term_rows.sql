-- Dense counts over the 1000 most frequent vocabulary terms, per question of both tables.
WITH d AS ({{document_term_counts}}),
k AS (SELECT least(1000, count(*)) AS k FROM ({{frequency_vocabulary}})),
q AS ({{_ascii_questions}}),
f AS (SELECT split, Id, map(list(term_id), list(tf)) AS m FROM d WHERE term_id < 1000 GROUP BY split, Id)
SELECT q.split, q.Id,
       list_transform(range((SELECT k FROM k)), lambda i: coalesce(f.m[i::INTEGER], 0)::INTEGER) AS counts,
       q.Y AS label
FROM q LEFT JOIN f USING (split, Id)
