-- Per run with a valid stage log: stage count, total seconds, costliest stage, CPU peak, memory range.
WITH s AS ({{parse_stage_logs}}),
bad AS ({{invalid_log_files}}),
v AS (SELECT run_id FROM stage_logs WHERE path NOT IN (SELECT path FROM bad WHERE kind = 'stage')),
per AS (
    SELECT run_id, count(*)::INTEGER AS n_stages, sum(duration_s) AS total_s,
           arg_max(stage, [duration_s, -stage_pos]) AS costliest_stage,
           max(s.after.cpu_pct) AS peak_cpu_pct,
           min(s.after.mem_available_gib) AS min_mem_available_gib,
           max(s.after.mem_available_gib) AS max_mem_available_gib
    FROM s GROUP BY run_id)
SELECT v.run_id, r.engine, r.engine_version, coalesce(per.n_stages, 0) AS n_stages,
       coalesce(per.total_s, 0.0) AS total_s, per.costliest_stage, per.peak_cpu_pct,
       per.min_mem_available_gib, per.max_mem_available_gib
FROM v LEFT JOIN per USING (run_id) LEFT JOIN runs r USING (run_id)
