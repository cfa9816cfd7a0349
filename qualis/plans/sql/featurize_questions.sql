-- Label index and ascending vocabulary term ids with their counts, per question of both tables.
WITH d AS ({{document_term_counts}}),
li AS ({{frequency_label_index}}),
q AS ({{_ascii_questions}}),
f AS (SELECT split, Id, list(term_id ORDER BY term_id) AS term_ids, list(tf ORDER BY term_id) AS counts FROM d GROUP BY split, Id)
SELECT q.split, q.Id, li.label_index, coalesce(f.term_ids, []) AS term_ids, coalesce(f.counts, []) AS counts
FROM q LEFT JOIN f USING (split, Id) LEFT JOIN li ON li.label = q.Y
