-- Years inside each code's span in which it has no row.
WITH staged AS (
    SELECT countrycode AS country_code,
           CASE WHEN country = 'Taiwan, Province of China' THEN 'Taiwan' ELSE country END AS country,
           region,
           year,
           CASE WHEN isfinite(gdppc) THEN CAST(round(gdppc) AS BIGINT) END AS gdp_per_capita,
           CASE WHEN isfinite(pop) THEN CAST(round(pop) AS BIGINT) END AS population
    FROM panel_raw
)
, rows AS (SELECT DISTINCT country_code, year FROM staged WHERE country_code IS NOT NULL AND year BETWEEN 1 AND 2024),
spans AS (SELECT country_code, MIN(year) AS lo, MAX(year) AS hi FROM rows GROUP BY country_code),
grid AS (SELECT s.country_code, CAST(t.year AS BIGINT) AS year FROM spans s, LATERAL (SELECT unnest(range(s.lo, s.hi + 1)) AS year) t)
SELECT g.country_code, g.year FROM grid g ANTI JOIN rows r ON r.country_code = g.country_code AND r.year = g.year
