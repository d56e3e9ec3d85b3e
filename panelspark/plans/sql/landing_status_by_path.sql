-- Per landing path: attempts by outcome, the kept landed run and the last attempt.
WITH landed AS (
    SELECT object_path, run_id,
           ROW_NUMBER() OVER (PARTITION BY object_path ORDER BY started_at, run_id) AS rn
    FROM land_runs
    WHERE status = 'landed'
),
p AS (
    SELECT object_path,
           COUNT(*) AS attempts,
           COUNT(*) FILTER (WHERE status = 'landed') AS landed,
           COUNT(*) FILTER (WHERE status = 'skipped') AS skipped,
           COUNT(*) FILTER (WHERE status = 'failed') AS failed,
           COUNT(*) FILTER (WHERE status IS NULL OR finished_at IS NULL) AS unfinished,
           MAX(started_at) AS last_attempt_at
    FROM land_runs
    GROUP BY object_path
)
SELECT p.object_path, CAST(p.attempts AS BIGINT) AS attempts, CAST(p.landed AS BIGINT) AS landed,
       CAST(p.skipped AS BIGINT) AS skipped, CAST(p.failed AS BIGINT) AS failed,
       CAST(p.unfinished AS BIGINT) AS unfinished, l.run_id AS kept_run_id, l.run_id IS NOT NULL AS present,
       p.last_attempt_at
FROM p LEFT JOIN landed l ON l.object_path = p.object_path AND l.rn = 1
