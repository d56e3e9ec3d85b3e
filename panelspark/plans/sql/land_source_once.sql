-- Per landing path: the earliest landed run (kept), attempts, skipped and unfinished runs.
WITH landed AS (
    SELECT object_path, run_id,
           ROW_NUMBER() OVER (PARTITION BY object_path ORDER BY started_at, run_id) AS rn
    FROM land_runs
    WHERE status = 'landed'
),
p AS (
    SELECT object_path,
           COUNT(*) AS attempts,
           COUNT(*) FILTER (WHERE status = 'skipped') AS skipped,
           COUNT(*) FILTER (WHERE status IS NULL OR status = 'failed') AS unfinished
    FROM land_runs
    GROUP BY object_path
)
SELECT p.object_path, l.run_id AS landed_run_id, CAST(p.attempts AS BIGINT) AS attempts,
       CAST(p.skipped AS BIGINT) AS skipped, CAST(p.unfinished AS BIGINT) AS unfinished,
       l.run_id IS NOT NULL AS is_landed
FROM p LEFT JOIN landed l ON l.object_path = p.object_path AND l.rn = 1
