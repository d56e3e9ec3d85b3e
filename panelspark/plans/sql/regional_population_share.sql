-- Regional population, world population and share per year from 1960.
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
    SELECT region, year, CAST(SUM(population) AS BIGINT) AS population
    FROM staged WHERE year BETWEEN 1960 AND 2024 AND population IS NOT NULL GROUP BY region, year
),
w AS (SELECT year, CAST(SUM(population) AS BIGINT) AS world_population FROM c GROUP BY year)
SELECT c.region, make_date(CAST(c.year AS INT), 1, 1) AS year, c.population, w.world_population,
       CASE WHEN w.world_population <> 0
            THEN round(CAST(c.population AS DOUBLE) / CAST(w.world_population AS DOUBLE) * 100 * 100) / 100
       END AS population_share
FROM c JOIN w USING (year)
