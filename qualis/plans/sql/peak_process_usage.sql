-- Per run: busiest Python/Java snapshot by CPU, peak memory and threads, distinct pids.
WITH u AS ({{process_usage}}),
p AS ({{parse_process_logs}}),
j AS (SELECT u.*, p.sampled_at FROM u JOIN p USING (path, pos)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY cpu_pct DESC NULLS LAST, sampled_at, pid, path, pos) AS rk
    FROM j),
g AS (SELECT run_id, max(cpu_pct) AS peak_cpu_pct, max(mem_gib) AS peak_mem_gib, max(threads) AS peak_threads,
             count(DISTINCT pid) AS processes FROM j GROUP BY run_id)
SELECT g.run_id, g.peak_cpu_pct, CASE WHEN g.peak_cpu_pct IS NOT NULL THEN r.pid END AS peak_pid,
       CASE WHEN g.peak_cpu_pct IS NOT NULL THEN r.name END AS peak_name, g.peak_mem_gib, g.peak_threads, g.processes
FROM g JOIN ranked r ON r.run_id = g.run_id AND r.rk = 1
