-- Host CPU seconds per wall-clock second of each stage, per engine and version.
WITH c AS ({{stage_cpu_time}}),
j AS (SELECT c.*, r.engine, r.engine_version FROM c LEFT JOIN runs r USING (run_id)
      WHERE c.cpu_s IS NOT NULL AND c.duration_s > 0)
SELECT engine, engine_version, stage, count(DISTINCT run_id) AS runs,
       avg(cpu_s / duration_s) AS mean_cpu_per_s, max(cpu_s / duration_s) AS max_cpu_per_s
FROM j GROUP BY engine, engine_version, stage
