-- Host CPU seconds during each stage: after minus before 'Time on CPU'.
WITH s AS ({{parse_stage_logs}})
SELECT run_id, stage_pos, stage, duration_s, s.after.cpu_time_s - s.before.cpu_time_s AS cpu_s FROM s
