-- Python and Java processes with uptime, CPU time and memory in GiB of the host's memory.
WITH p AS ({{parse_process_logs}})
SELECT p.path, p.pos, p.run_id, p.pid, p.name, epoch_us(p.sampled_at - p.created_at) / 1e6 AS uptime_s,
       p.cpu_time_s, p.cpu_pct, p.threads, r.mem_total_gib * p.mem_pct / 100 AS mem_gib
FROM p LEFT JOIN runs r USING (run_id)
WHERE p.name LIKE '%python%' OR p.name LIKE '%java%'
