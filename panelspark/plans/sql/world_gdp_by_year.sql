-- World GDP per calendar year over complete rows, with reporting codes and rows.
WITH staged AS (
    SELECT countrycode AS country_code,
           CASE WHEN country = 'Taiwan, Province of China' THEN 'Taiwan' ELSE country END AS country,
           region,
           year,
           CASE WHEN isfinite(gdppc) THEN CAST(round(gdppc) AS BIGINT) END AS gdp_per_capita,
           CASE WHEN isfinite(pop) THEN CAST(round(pop) AS BIGINT) END AS population
    FROM panel_raw
)
SELECT make_date(CAST(year AS INT), 1, 1) AS year,
       CAST(SUM(gdp_per_capita * population * 1000) AS BIGINT) AS world_gdp,
       CAST(COUNT(DISTINCT country_code) AS BIGINT) AS entities, CAST(COUNT(*) AS BIGINT) AS row_count
FROM staged
WHERE year BETWEEN 1 AND 2024 AND gdp_per_capita IS NOT NULL AND population IS NOT NULL
GROUP BY staged.year
