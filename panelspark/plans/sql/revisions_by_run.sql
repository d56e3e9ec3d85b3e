-- Per run: rows, keys, keys revised after an earlier load by another run, and late rows.
WITH per_row AS (
    SELECT r.run_id, r.countrycode, r.year,
           EXISTS (SELECT 1 FROM panel_raw o
                   WHERE o.countrycode IS NOT DISTINCT FROM r.countrycode AND o.year IS NOT DISTINCT FROM r.year
                     AND o.run_id <> r.run_id AND o.loaded_at < r.loaded_at) AS has_earlier,
           EXISTS (SELECT 1 FROM panel_raw o
                   WHERE o.countrycode IS NOT DISTINCT FROM r.countrycode AND o.year IS NOT DISTINCT FROM r.year
                     AND o.run_id <> r.run_id AND o.loaded_at > r.loaded_at) AS is_late
    FROM panel_raw r
),
key_run AS (
    SELECT run_id, countrycode, year, bool_or(has_earlier) AS revised FROM per_row GROUP BY ALL
),
k AS (
    SELECT run_id, COUNT(*) AS keys, COUNT(*) FILTER (WHERE revised) AS revised_keys FROM key_run GROUP BY run_id
),
rr AS (
    SELECT run_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_late) AS late_rows FROM per_row GROUP BY run_id
)
SELECT k.run_id, CAST(rr.n AS BIGINT) AS rows, CAST(k.keys AS BIGINT) AS keys,
       CAST(k.keys - k.revised_keys AS BIGINT) AS new_keys, CAST(k.revised_keys AS BIGINT) AS revised_keys,
       CAST(rr.late_rows AS BIGINT) AS late_rows
FROM k JOIN rr USING (run_id)
