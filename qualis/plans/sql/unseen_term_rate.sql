-- Validation tokens (repeats counted) outside the training vocabulary, per validation label.
WITH v AS ({{frequency_vocabulary}}),
r AS (
    SELECT row_number() OVER () AS rid, Y,
           list_filter(regexp_extract_all(lower(replace(coalesce(Title, '') || ' ' || coalesce(Body, ''), 'İ', 'i' || chr(775))), '[a-z0-9_]+'),
                       lambda t: NOT list_contains(swl.w, t)) AS tokens
    FROM valid_questions, (SELECT list(DISTINCT lower(word)) AS w FROM stop_words) swl),
per AS (
    SELECT r.rid, any_value(r.Y) AS label, len(any_value(r.tokens)) AS toks,
           count(v.term) AS known
    FROM r LEFT JOIN (SELECT rid, unnest(tokens) AS term FROM r) t USING (rid) LEFT JOIN v ON v.term = t.term
    GROUP BY r.rid)
SELECT label, sum(toks)::BIGINT AS tokens, sum(toks - known)::BIGINT AS unseen,
       CASE WHEN sum(toks) > 0 THEN sum(toks - known) / sum(toks) END AS rate,
       count(*) FILTER (WHERE known = 0)::BIGINT AS questions_without_terms
FROM per GROUP BY label
