-- One row per listed process of every valid process-log file.
WITH pr AS (
    SELECT path, run_id, content FROM process_logs
    WHERE CASE WHEN json_valid(content) THEN json_type(content::JSON) = 'OBJECT' ELSE false END
      AND json_type(content::JSON -> 'processes') = 'ARRAY'),
p AS (
    SELECT path, run_id, unnest(json_extract(content, '$.processes[*]')) AS p,
           unnest(range(1, json_array_length(content, '$.processes')::BIGINT + 1)) AS pos
    FROM pr),
bad AS (SELECT path FROM p GROUP BY path HAVING NOT bool_and(json_type(p) = 'OBJECT'))
SELECT path, run_id, pos::INTEGER AS pos, TRY_CAST(p ->> 'PID' AS BIGINT) AS pid, p ->> 'Process name' AS name,
       TRY_STRPTIME(p ->> 'Current time', '%Y-%m-%d %H:%M:%S') AS sampled_at,
       TRY_STRPTIME(p ->> 'Create time', '%Y-%m-%d %H:%M:%S') AS created_at,
       CASE WHEN regexp_matches(p ->> 'Uptime', '^\s*(?:([0-9]+) days?, )?([0-9]+):([0-9]{1,2}):([0-9]{1,2}(?:\.[0-9]+)?)\s*$')
            THEN coalesce(TRY_CAST(nullif(regexp_extract(p ->> 'Uptime', '^\s*([0-9]+) days?, ', 1), '') AS DOUBLE), 0) * 86400
                 + regexp_extract(p ->> 'Uptime', '([0-9]+):([0-9]{1,2}):([0-9]{1,2}(?:\.[0-9]+)?)\s*$', 1)::DOUBLE * 3600
                 + regexp_extract(p ->> 'Uptime', '([0-9]+):([0-9]{1,2}):([0-9]{1,2}(?:\.[0-9]+)?)\s*$', 2)::DOUBLE * 60
                 + regexp_extract(p ->> 'Uptime', '([0-9]+):([0-9]{1,2}):([0-9]{1,2}(?:\.[0-9]+)?)\s*$', 3)::DOUBLE END AS uptime_s,
       CASE WHEN regexp_matches(p ->> 'Time on CPU', '^\s*(?:([0-9]+) days?, )?([0-9]+):([0-9]{1,2}):([0-9]{1,2}(?:\.[0-9]+)?)\s*$')
            THEN coalesce(TRY_CAST(nullif(regexp_extract(p ->> 'Time on CPU', '^\s*([0-9]+) days?, ', 1), '') AS DOUBLE), 0) * 86400
                 + regexp_extract(p ->> 'Time on CPU', '([0-9]+):([0-9]{1,2}):([0-9]{1,2}(?:\.[0-9]+)?)\s*$', 1)::DOUBLE * 3600
                 + regexp_extract(p ->> 'Time on CPU', '([0-9]+):([0-9]{1,2}):([0-9]{1,2}(?:\.[0-9]+)?)\s*$', 2)::DOUBLE * 60
                 + regexp_extract(p ->> 'Time on CPU', '([0-9]+):([0-9]{1,2}):([0-9]{1,2}(?:\.[0-9]+)?)\s*$', 3)::DOUBLE END AS cpu_time_s,
       TRY_CAST(nullif(regexp_extract(p ->> 'CPU in use', '^\s*([+-]?[0-9]+(\.[0-9]*)?|[+-]?\.[0-9]+)', 1), '') AS DOUBLE) AS cpu_pct,
       TRY_CAST(p ->> 'Nb of threads' AS INTEGER) AS threads,
       TRY_CAST(nullif(regexp_extract(p ->> 'Memory in use', '^\s*([+-]?[0-9]+(\.[0-9]*)?|[+-]?\.[0-9]+)', 1), '') AS DOUBLE) AS mem_pct,
       TRY_CAST(nullif(regexp_extract(p ->> 'Memory_usage', '^\s*([+-]?[0-9]+(\.[0-9]*)?|[+-]?\.[0-9]+)', 1), '') AS DOUBLE) AS mem_gib
FROM p WHERE path NOT IN (SELECT path FROM bad)
