-- Token totals, distinct terms and shared terms of the two profiles over labelled training rows.
WITH a AS ({{_ascii_train}}),
u AS (
    SELECT list_filter(string_split(regexp_replace(lower(replace(coalesce(Title, '') || ' ' || coalesce(Body, ''), 'İ', 'i' || chr(775))), '[^\p{L}\p{N}_]+', ' ', 'g'), ' '),
                       lambda x: length(x) >= 2 AND NOT list_contains(swe.w, x)) AS tokens
    FROM train_questions, (SELECT list(DISTINCT word) AS w FROM stop_words) swe WHERE Y IS NOT NULL),
ta AS (SELECT DISTINCT unnest(tokens) AS term FROM a),
tu AS (SELECT DISTINCT unnest(tokens) AS term FROM u),
shared AS (SELECT count(*) AS n FROM ta JOIN tu USING (term))
SELECT 'ascii' AS profile, (SELECT sum(len(tokens)) FROM a)::BIGINT AS tokens, (SELECT count(*) FROM ta)::BIGINT AS terms,
       (SELECT n FROM shared)::BIGINT AS shared_terms, (SELECT count(*) FROM a WHERE len(tokens) = 0)::BIGINT AS questions_without_tokens
UNION ALL
SELECT 'unicode', (SELECT sum(len(tokens)) FROM u)::BIGINT, (SELECT count(*) FROM tu)::BIGINT,
       (SELECT n FROM shared)::BIGINT, (SELECT count(*) FROM u WHERE len(tokens) = 0)::BIGINT
