-- Population-weighted GDP per capita per region and year over complete rows.
WITH staged AS (
    SELECT countrycode AS country_code,
           CASE WHEN country = 'Taiwan, Province of China' THEN 'Taiwan' ELSE country END AS country,
           region,
           year,
           CASE WHEN isfinite(gdppc) THEN CAST(round(gdppc) AS BIGINT) END AS gdp_per_capita,
           CASE WHEN isfinite(pop) THEN CAST(round(pop) AS BIGINT) END AS population
    FROM panel_raw
)
, g AS (
    SELECT region, year, CAST(SUM(population) AS BIGINT) AS population,
           CAST(SUM(gdp_per_capita * population * 1000) AS BIGINT) AS gdp
    FROM staged
    WHERE year BETWEEN 1 AND 2024 AND gdp_per_capita IS NOT NULL AND population IS NOT NULL
    GROUP BY region, year
)
SELECT region, make_date(CAST(year AS INT), 1, 1) AS year, population, gdp,
       CASE WHEN population <> 0 THEN CAST(gdp AS DOUBLE) / (CAST(population AS DOUBLE) * 1000.0) END AS gdp_per_capita
FROM g
