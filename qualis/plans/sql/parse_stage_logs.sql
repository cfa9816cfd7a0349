-- One row per stage of every valid stage-log file, with parsed before/after snapshots.
WITH st AS (
    SELECT path, run_id, content FROM stage_logs
    WHERE CASE WHEN json_valid(content) THEN json_type(content::JSON) = 'OBJECT' ELSE false END),
k AS (
    SELECT path, run_id, content, unnest(json_keys(content)) AS stage,
           unnest(range(1, len(json_keys(content))::BIGINT + 1)) AS stage_pos
    FROM st),
v AS (SELECT *, json_extract(content, '$."' || stage || '"') AS val FROM k),
ok AS (
    SELECT *, json_type(val) = 'ARRAY' AND json_array_length(val) = 3
              AND json_type(val -> 0) = 'OBJECT' AND json_type(val -> 1) = 'OBJECT'
              AND json_type(val -> 2) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AS good
    FROM v),
files AS (SELECT path FROM ok GROUP BY path HAVING bool_and(good)),
parsed AS (
    SELECT run_id, stage_pos::INTEGER AS stage_pos, stage, (val ->> 2)::DOUBLE AS duration_s, val -> 0 AS b, val -> 1 AS a
    FROM ok WHERE path IN (SELECT path FROM files))
SELECT run_id, stage_pos, stage, duration_s,
       {'cpu_pct': TRY_CAST(nullif(regexp_extract(b ->> 'CPU in use', '^\s*([+-]?[0-9]+(\.[0-9]*)?|[+-]?\.[0-9]+)', 1), '') AS DOUBLE),
        'cpu_time_s': CASE WHEN regexp_matches(b ->> 'Time on CPU', '^\s*(?:([0-9]+) days?, )?([0-9]+):([0-9]{1,2}):([0-9]{1,2}(?:\.[0-9]+)?)\s*$')
                           THEN coalesce(TRY_CAST(nullif(regexp_extract(b ->> 'Time on CPU', '^\s*([0-9]+) days?, ', 1), '') AS DOUBLE), 0) * 86400
                                + regexp_extract(b ->> 'Time on CPU', '([0-9]+):([0-9]{1,2}):([0-9]{1,2}(?:\.[0-9]+)?)\s*$', 1)::DOUBLE * 3600
                                + regexp_extract(b ->> 'Time on CPU', '([0-9]+):([0-9]{1,2}):([0-9]{1,2}(?:\.[0-9]+)?)\s*$', 2)::DOUBLE * 60
                                + regexp_extract(b ->> 'Time on CPU', '([0-9]+):([0-9]{1,2}):([0-9]{1,2}(?:\.[0-9]+)?)\s*$', 3)::DOUBLE END,
        'mem_available_gib': TRY_CAST(nullif(regexp_extract(b ->> 'Memory in use', '^\s*([+-]?[0-9]+(\.[0-9]*)?|[+-]?\.[0-9]+)', 1), '') AS DOUBLE),
        'disk_used_pct': TRY_CAST(nullif(regexp_extract(b ->> 'Disk in use', '^\s*([+-]?[0-9]+(\.[0-9]*)?|[+-]?\.[0-9]+)', 1), '') AS DOUBLE),
        'disk_free_gib': TRY_CAST(nullif(regexp_extract(b ->> 'Disk free', '^\s*([+-]?[0-9]+(\.[0-9]*)?|[+-]?\.[0-9]+)', 1), '') AS DOUBLE)} AS before,
       {'cpu_pct': TRY_CAST(nullif(regexp_extract(a ->> 'CPU in use', '^\s*([+-]?[0-9]+(\.[0-9]*)?|[+-]?\.[0-9]+)', 1), '') AS DOUBLE),
        'cpu_time_s': CASE WHEN regexp_matches(a ->> 'Time on CPU', '^\s*(?:([0-9]+) days?, )?([0-9]+):([0-9]{1,2}):([0-9]{1,2}(?:\.[0-9]+)?)\s*$')
                           THEN coalesce(TRY_CAST(nullif(regexp_extract(a ->> 'Time on CPU', '^\s*([0-9]+) days?, ', 1), '') AS DOUBLE), 0) * 86400
                                + regexp_extract(a ->> 'Time on CPU', '([0-9]+):([0-9]{1,2}):([0-9]{1,2}(?:\.[0-9]+)?)\s*$', 1)::DOUBLE * 3600
                                + regexp_extract(a ->> 'Time on CPU', '([0-9]+):([0-9]{1,2}):([0-9]{1,2}(?:\.[0-9]+)?)\s*$', 2)::DOUBLE * 60
                                + regexp_extract(a ->> 'Time on CPU', '([0-9]+):([0-9]{1,2}):([0-9]{1,2}(?:\.[0-9]+)?)\s*$', 3)::DOUBLE END,
        'mem_available_gib': TRY_CAST(nullif(regexp_extract(a ->> 'Memory in use', '^\s*([+-]?[0-9]+(\.[0-9]*)?|[+-]?\.[0-9]+)', 1), '') AS DOUBLE),
        'disk_used_pct': TRY_CAST(nullif(regexp_extract(a ->> 'Disk in use', '^\s*([+-]?[0-9]+(\.[0-9]*)?|[+-]?\.[0-9]+)', 1), '') AS DOUBLE),
        'disk_free_gib': TRY_CAST(nullif(regexp_extract(a ->> 'Disk free', '^\s*([+-]?[0-9]+(\.[0-9]*)?|[+-]?\.[0-9]+)', 1), '') AS DOUBLE)} AS after
FROM parsed
