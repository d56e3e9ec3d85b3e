-- Current panel: per (countrycode, year), NULL a value, the row loaded last;
-- ties by run, then greater gdppc and pop (NULL lowest, NaN highest).
WITH ranked AS (
    SELECT *,
           CAST(COUNT(*) OVER (PARTITION BY countrycode, year) AS BIGINT) AS versions,
           ROW_NUMBER() OVER (PARTITION BY countrycode, year
                              ORDER BY loaded_at DESC, run_id DESC, gdppc DESC NULLS LAST, pop DESC NULLS LAST,
                                       country DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM panel_raw
)
SELECT countrycode, year, country, region, pop, gdppc, run_id, loaded_at, versions
FROM ranked
WHERE rn = 1
