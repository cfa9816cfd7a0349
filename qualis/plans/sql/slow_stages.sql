-- Stages that took more than twice the median of the same stage, engine and version.
WITH entries AS (
  SELECT 'file' AS source, run_id, stage, duration_s FROM ({{parse_stage_logs}})
  UNION ALL SELECT 'stream', run_id, stage, duration_s FROM ({{compact_stage_calls}})
), known AS (
  SELECT e.*, r.engine, r.engine_version,
         median(duration_s) OVER (PARTITION BY stage, engine, engine_version) AS usual_s
  FROM entries e LEFT JOIN runs r USING (run_id)
)
SELECT source, run_id, stage, engine, engine_version, duration_s, usual_s,
       CASE WHEN usual_s <> 0 THEN duration_s / usual_s END AS ratio
FROM known WHERE duration_s > 2 * usual_s
