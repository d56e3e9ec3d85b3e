-- Codes whose several names repeat their map rows.
WITH staged AS (
    SELECT countrycode AS country_code,
           CASE WHEN country = 'Taiwan, Province of China' THEN 'Taiwan' ELSE country END AS country,
           region,
           year,
           CASE WHEN isfinite(gdppc) THEN CAST(round(gdppc) AS BIGINT) END AS gdp_per_capita,
           CASE WHEN isfinite(pop) THEN CAST(round(pop) AS BIGINT) END AS population
    FROM panel_raw
)
, rows AS (
    SELECT * FROM staged
    WHERE year BETWEEN 1 AND 2024 AND gdp_per_capita IS NOT NULL AND population IS NOT NULL AND country_code IS NOT NULL
),
g AS (
    SELECT country_code, COUNT(DISTINCT country) + MAX(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS names,
           COUNT(*) AS complete_rows
    FROM rows GROUP BY country_code
)
SELECT country_code, CAST(names AS BIGINT) AS names, CAST(complete_rows AS BIGINT) AS complete_rows,
       CAST(names * complete_rows AS BIGINT) AS bubble_rows
FROM g WHERE names > 1
