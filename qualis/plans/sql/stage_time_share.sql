-- Mean seconds and share of run time per stage, for each engine and version.
WITH s AS ({{parse_stage_logs}}),
t AS (SELECT *, sum(duration_s) OVER (PARTITION BY run_id) AS run_total FROM s),
j AS (SELECT t.*, r.engine, r.engine_version FROM t LEFT JOIN runs r USING (run_id))
SELECT engine, engine_version, stage, count(DISTINCT run_id) AS runs, avg(duration_s) AS mean_s,
       CASE WHEN sum(run_total) <> 0 THEN sum(duration_s) / sum(run_total) END AS share
FROM j GROUP BY engine, engine_version, stage
