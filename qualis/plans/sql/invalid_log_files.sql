-- Run-log files that are not exactly one JSON value of the right shape, with 'empty' or 'invalid'.
WITH st AS (
    SELECT path, run_id, content, CASE WHEN json_valid(content) THEN content END::JSON AS j FROM stage_logs),
st_vals AS (
    SELECT path, bool_and(
               json_type(v) = 'ARRAY' AND json_array_length(v) = 3
               AND json_type(v -> 0) = 'OBJECT' AND json_type(v -> 1) = 'OBJECT'
               AND json_type(v -> 2) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')) AS ok
    FROM (SELECT path, j, unnest(json_keys(j)) AS k FROM st WHERE json_type(j) = 'OBJECT'),
         LATERAL (SELECT json_extract(j, '$."' || k || '"') AS v)
    GROUP BY path),
stage AS (
    SELECT st.path, st.run_id, 'stage' AS kind, st.content,
           coalesce(json_type(st.j) = 'OBJECT' AND coalesce(st_vals.ok, true), false) AS valid
    FROM st LEFT JOIN st_vals USING (path)),
pr AS (
    SELECT path, run_id, content, CASE WHEN json_valid(content) THEN content END::JSON AS j FROM process_logs),
pr_items AS (
    SELECT path, bool_and(json_type(p) = 'OBJECT') AS ok
    FROM (SELECT path, unnest(json_extract(j, '$.processes[*]')) AS p FROM pr
          WHERE json_type(j) = 'OBJECT' AND json_type(j -> 'processes') = 'ARRAY')
    GROUP BY path),
process AS (
    SELECT pr.path, pr.run_id, 'process' AS kind, pr.content,
           coalesce(json_type(pr.j) = 'OBJECT' AND json_type(pr.j -> 'processes') = 'ARRAY'
                    AND coalesce(pr_items.ok, true), false) AS valid
    FROM pr LEFT JOIN pr_items USING (path))
SELECT path, run_id, kind, CASE WHEN regexp_full_match(coalesce(content, ''), '[ \t\n\r]*') THEN 'empty' ELSE 'invalid' END AS reason
FROM (SELECT * FROM stage UNION ALL SELECT * FROM process) WHERE NOT valid
