-- Per streamed run: distinct calls and stages, last stage, seconds of each stage's last call, latest log time.
WITH c AS (SELECT DISTINCT * FROM stage_calls),
last AS (SELECT run_id, stage, arg_max(duration_s, call_seq) AS d FROM c GROUP BY run_id, stage)
SELECT run_id, count(DISTINCT call_seq) AS calls, count(DISTINCT stage) AS stages,
       arg_max(stage, call_seq) AS last_stage, (SELECT sum(d) FROM last l WHERE l.run_id = c.run_id) AS total_s,
       max(logged_at) AS last_logged_at
FROM c GROUP BY run_id
