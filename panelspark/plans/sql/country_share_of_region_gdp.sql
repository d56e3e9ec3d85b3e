-- Each code's percentage of its region's GDP per year from 1960.
WITH staged AS (
    SELECT countrycode AS country_code,
           CASE WHEN country = 'Taiwan, Province of China' THEN 'Taiwan' ELSE country END AS country,
           region,
           year,
           CASE WHEN isfinite(gdppc) THEN CAST(round(gdppc) AS BIGINT) END AS gdp_per_capita,
           CASE WHEN isfinite(pop) THEN CAST(round(pop) AS BIGINT) END AS population
    FROM panel_raw
)
, c AS (
    SELECT region, country_code, year, CAST(SUM(gdp_per_capita * population * 1000) AS BIGINT) AS gdp
    FROM staged
    WHERE year BETWEEN 1960 AND 2024 AND gdp_per_capita IS NOT NULL AND population IS NOT NULL
    GROUP BY region, country_code, year
),
t AS (SELECT region, year, CAST(SUM(gdp) AS BIGINT) AS region_gdp FROM c GROUP BY region, year)
SELECT c.region, c.country_code, make_date(CAST(c.year AS INT), 1, 1) AS year, c.gdp, t.region_gdp,
       CASE WHEN t.region_gdp <> 0
            THEN round(CAST(c.gdp AS DOUBLE) / CAST(t.region_gdp AS DOUBLE) * 100 * 100) / 100 END AS share_of_region
FROM c JOIN t ON t.region IS NOT DISTINCT FROM c.region AND t.year = c.year
