-- Largest number of a run's Python/Java pids alive at once (closed intervals), and when first reached.
WITH u AS ({{process_usage}}),
p AS ({{parse_process_logs}}),
j AS (SELECT u.run_id, u.pid, p.created_at, p.sampled_at FROM u JOIN p USING (path, pos)),
life AS (SELECT run_id, pid, min(created_at) AS s, max(sampled_at) AS e FROM j
         WHERE created_at IS NOT NULL AND sampled_at IS NOT NULL GROUP BY run_id, pid),
ev AS (SELECT run_id, s AS t, 0 AS kind, 1 AS d FROM life UNION ALL SELECT run_id, e, 1, -1 FROM life),
a AS (SELECT run_id, t, sum(d) OVER (PARTITION BY run_id ORDER BY t, kind ROWS UNBOUNDED PRECEDING) AS alive FROM ev)
SELECT run_id, max(alive)::INTEGER AS max_alive, arg_min(t, [-alive, epoch_us(t)]) AS at FROM a GROUP BY run_id
