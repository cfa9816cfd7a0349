-- Seconds per stage with each run's total.
WITH s AS ({{parse_stage_logs}})
SELECT run_id, stage_pos, stage, duration_s, sum(duration_s) OVER (PARTITION BY run_id) AS run_total_s FROM s
