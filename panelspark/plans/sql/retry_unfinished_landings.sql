-- Paths never landed whose latest attempt (by start, then run) failed or stopped.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY object_path ORDER BY started_at DESC, run_id DESC) AS rn
    FROM land_runs
),
agg AS (
    SELECT object_path, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE status = 'landed') AS landed
    FROM land_runs
    GROUP BY object_path
)
SELECT r.object_path, r.run_id AS last_run_id, r.status AS last_status, r.started_at AS last_started_at,
       r.http_status AS last_http_status, CAST(a.attempts AS BIGINT) AS attempts
FROM ranked r JOIN agg a USING (object_path)
WHERE r.rn = 1 AND a.landed = 0 AND (r.status IS NULL OR r.status = 'failed')
