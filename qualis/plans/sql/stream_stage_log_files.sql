-- Stages of every valid stage-log file (the streamed result equals the batch parse).
WITH s AS ({{parse_stage_logs}})
SELECT run_id, stage_pos, stage, duration_s, before, after FROM s
