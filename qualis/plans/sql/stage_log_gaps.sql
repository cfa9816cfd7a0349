-- The usual stages of its engine that each valid stage log lacks.
WITH usual(engine, stages) AS (VALUES
    ('spark', ['init_spark', 'load_data', 'clean_data', 'preprocess_data', 'init_bow', 'build_bow', 'transform_bow',
               'train', 'predict', 'evaluate']),
    ('dask', ['load_data', 'clean_data', 'preprocess_data', 'build_bow_model', 'train_model'])),
st AS (
    SELECT path, run_id, content::JSON AS j
    FROM stage_logs WHERE CASE WHEN json_valid(content) THEN json_type(content::JSON) = 'OBJECT' ELSE false END),
broken AS (
    SELECT path FROM (SELECT path, j, unnest(json_keys(j)) AS k FROM st),
         LATERAL (SELECT json_extract(j, '$."' || k || '"') AS v)
    WHERE NOT coalesce(json_type(v) = 'ARRAY' AND json_array_length(v) = 3
                       AND json_type(v -> 0) = 'OBJECT' AND json_type(v -> 1) = 'OBJECT'
                       AND json_type(v -> 2) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false)),
found AS (
    SELECT path, run_id, engine, stages, json_keys(j) AS logged
    FROM st JOIN runs USING (run_id) JOIN usual USING (engine)
    WHERE path NOT IN (SELECT path FROM broken))
SELECT path, run_id, engine, list_filter(stages, lambda s: NOT list_contains(logged, s)) AS missing,
       logged[-1] AS last_stage, NOT list_contains(logged, stages[-1]) AS stopped_early
FROM found
