-- Processes of every valid process-log file (the streamed result equals the batch parse).
WITH p AS ({{parse_process_logs}})
SELECT path, pos, run_id, pid, name, sampled_at, created_at, cpu_pct, mem_gib FROM p
