-- Dense yearly GDP per code over its own span; gaps carry the nearest earlier known value, edges 0.
WITH staged AS (
    SELECT countrycode AS country_code,
           CASE WHEN country = 'Taiwan, Province of China' THEN 'Taiwan' ELSE country END AS country,
           region,
           year,
           CASE WHEN isfinite(gdppc) THEN CAST(round(gdppc) AS BIGINT) END AS gdp_per_capita,
           CASE WHEN isfinite(pop) THEN CAST(round(pop) AS BIGINT) END AS population
    FROM panel_raw
)
, cal AS (SELECT * FROM staged WHERE country_code IS NOT NULL AND year BETWEEN 1 AND 2024),
cells AS (
    SELECT country_code, year,
           CAST(SUM(CASE WHEN gdp_per_capita IS NOT NULL AND population IS NOT NULL
                         THEN gdp_per_capita * population * 1000 END) AS BIGINT) AS known
    FROM cal GROUP BY country_code, year
),
spans AS (SELECT country_code, MIN(year) AS lo, MAX(year) AS hi FROM cells GROUP BY country_code),
grid AS (
    SELECT s.country_code, CAST(t.year AS BIGINT) AS year
    FROM spans s, LATERAL (SELECT unnest(range(s.lo, s.hi + 1)) AS year) t
),
known AS (SELECT country_code, year, known FROM cells WHERE known IS NOT NULL),
dense AS (SELECT g.country_code, g.year, c.known FROM grid g LEFT JOIN cells c USING (country_code, year)),
prev AS (
    SELECT d.country_code, d.year, d.known, k.year AS prev_year, k.known AS prev_known
    FROM dense d ASOF LEFT JOIN known k ON d.country_code = k.country_code AND d.year >= k.year
),
bounds AS (
    SELECT p.*, k.year AS next_year, k.known AS next_known
    FROM prev p ASOF LEFT JOIN known k ON p.country_code = k.country_code AND p.year <= k.year
)
SELECT country_code, make_date(CAST(year AS INT), 1, 1) AS year,
       CASE WHEN known IS NOT NULL THEN CAST(known AS DOUBLE)
            WHEN prev_known IS NULL OR next_known IS NULL THEN 0.0
            ELSE CAST(prev_known AS DOUBLE) END AS gdp,
       known IS NOT NULL AS observed
FROM bounds
