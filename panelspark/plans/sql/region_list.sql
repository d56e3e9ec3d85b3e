-- Regions of calendar rows with row and complete-row counts.
WITH staged AS (
    SELECT countrycode AS country_code,
           CASE WHEN country = 'Taiwan, Province of China' THEN 'Taiwan' ELSE country END AS country,
           region,
           year,
           CASE WHEN isfinite(gdppc) THEN CAST(round(gdppc) AS BIGINT) END AS gdp_per_capita,
           CASE WHEN isfinite(pop) THEN CAST(round(pop) AS BIGINT) END AS population
    FROM panel_raw
)
SELECT region, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE gdp_per_capita IS NOT NULL AND population IS NOT NULL) AS BIGINT) AS complete_rows
FROM staged WHERE year BETWEEN 1 AND 2024 GROUP BY region
