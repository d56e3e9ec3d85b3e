-- Regional GDP, world GDP and percentage share per year from 1960 over complete rows.
WITH staged AS (
    SELECT countrycode AS country_code,
           CASE WHEN country = 'Taiwan, Province of China' THEN 'Taiwan' ELSE country END AS country,
           region,
           year,
           CASE WHEN isfinite(gdppc) THEN CAST(round(gdppc) AS BIGINT) END AS gdp_per_capita,
           CASE WHEN isfinite(pop) THEN CAST(round(pop) AS BIGINT) END AS population
    FROM panel_raw
),
c AS (
    SELECT region, year, CAST(SUM(gdp_per_capita * population * 1000) AS BIGINT) AS gdp
    FROM staged
    WHERE year BETWEEN 1960 AND 2024 AND gdp_per_capita IS NOT NULL AND population IS NOT NULL
    GROUP BY region, year
),
w AS (SELECT year, CAST(SUM(gdp) AS BIGINT) AS world_gdp FROM c GROUP BY year)
SELECT c.region, make_date(CAST(c.year AS INT), 1, 1) AS year, c.gdp, w.world_gdp,
       CASE WHEN w.world_gdp <> 0
            THEN round(CAST(c.gdp AS DOUBLE) / CAST(w.world_gdp AS DOUBLE) * 100 * 100) / 100 END AS gdp_share
FROM c JOIN w USING (year)
