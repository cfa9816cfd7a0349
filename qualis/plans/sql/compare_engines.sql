-- Run totals per engine and version.
WITH c AS ({{compare_runs}})
SELECT engine, engine_version, count(*) AS runs, avg(total_s) AS mean_total_s, min(total_s) AS min_total_s,
       max(total_s) AS max_total_s, avg(n_stages) AS mean_stages
FROM c GROUP BY engine, engine_version
