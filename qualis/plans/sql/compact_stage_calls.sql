-- One entry per run and stage from the deduplicated calls; the last call wins, the first call fixes the position.
WITH c AS (SELECT DISTINCT * FROM stage_calls),
g AS (
    SELECT run_id, stage, min(call_seq) AS first_seq, max(call_seq) AS call_seq, count(DISTINCT call_seq) AS calls
    FROM c GROUP BY run_id, stage)
SELECT g.run_id, g.stage, (row_number() OVER (PARTITION BY g.run_id ORDER BY g.first_seq))::INTEGER AS stage_pos,
       g.call_seq, g.calls, c.before, c.after, c.duration_s
FROM g JOIN c ON c.run_id = g.run_id AND c.call_seq = g.call_seq
