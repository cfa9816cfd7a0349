-- CPU percent and memory available after each stage.
WITH s AS ({{parse_stage_logs}})
SELECT run_id, stage_pos, stage, s.after.cpu_pct AS cpu_pct, s.after.mem_available_gib AS mem_available_gib FROM s
