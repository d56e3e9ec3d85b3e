-- Keys delivered in two or more distinct versions of (country, region, pop, gdppc).
WITH cur AS (
    SELECT countrycode, year, gdppc, pop,
           ROW_NUMBER() OVER (PARTITION BY countrycode, year
                              ORDER BY loaded_at DESC, run_id DESC, gdppc DESC NULLS LAST, pop DESC NULLS LAST,
                                       country DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM panel_raw
),
v AS (
    SELECT countrycode, year, COUNT(*) AS versions
    FROM (SELECT DISTINCT countrycode, year, country, region, pop, gdppc FROM panel_raw)
    GROUP BY ALL
),
k AS (
    SELECT countrycode, year, COUNT(*) AS n, MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
    FROM panel_raw
    GROUP BY ALL
)
SELECT k.countrycode, k.year, CAST(v.versions AS BIGINT) AS versions, CAST(k.n AS BIGINT) AS rows,
       k.first_loaded_at, k.last_loaded_at, cur.gdppc AS current_gdppc, cur.pop AS current_pop
FROM k
JOIN v ON v.countrycode IS NOT DISTINCT FROM k.countrycode AND v.year IS NOT DISTINCT FROM k.year
JOIN cur ON cur.rn = 1 AND cur.countrycode IS NOT DISTINCT FROM k.countrycode AND cur.year IS NOT DISTINCT FROM k.year
WHERE v.versions >= 2
