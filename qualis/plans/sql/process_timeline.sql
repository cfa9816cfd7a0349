-- Timeline bars; python3.6 processes numbered by position within their file.
WITH u AS ({{process_usage}}),
p AS ({{parse_process_logs}}),
j AS (SELECT u.path, u.pos, u.run_id, u.name, p.created_at, p.sampled_at FROM u JOIN p USING (path, pos))
SELECT path, pos, run_id,
       CASE WHEN name = 'python3.6'
            THEN name || '-' || (row_number() OVER (PARTITION BY path, name = 'python3.6' ORDER BY pos) - 1)::VARCHAR
            ELSE name END AS task,
       created_at AS start, sampled_at AS finish
FROM j
