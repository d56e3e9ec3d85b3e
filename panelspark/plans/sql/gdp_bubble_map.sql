-- Complete rows with rounded total GDP, each repeated once per distinct name of its code.
WITH staged AS (
    SELECT countrycode AS country_code,
           CASE WHEN country = 'Taiwan, Province of China' THEN 'Taiwan' ELSE country END AS country,
           region,
           year,
           CASE WHEN isfinite(gdppc) THEN CAST(round(gdppc) AS BIGINT) END AS gdp_per_capita,
           CASE WHEN isfinite(pop) THEN CAST(round(pop) AS BIGINT) END AS population
    FROM panel_raw
),
r AS (
    SELECT * FROM staged
    WHERE year BETWEEN 1 AND 2024 AND gdp_per_capita IS NOT NULL AND population IS NOT NULL
      AND country_code IS NOT NULL
),
names AS (SELECT country_code, count(*) AS k FROM (SELECT DISTINCT country_code, country FROM r) GROUP BY country_code),
copies AS (SELECT country_code, unnest(range(k)) AS copy FROM names)
SELECT r.country_code, r.country, r.region, make_date(CAST(r.year AS INT), 1, 1) AS year,
       r.gdp_per_capita, r.population,
       CASE WHEN isfinite(CAST(r.gdp_per_capita AS DOUBLE) * CAST(r.population AS DOUBLE) * 1000.0)
            THEN round(CAST(r.gdp_per_capita AS DOUBLE) * CAST(r.population AS DOUBLE) * 1000.0) END AS gdp
FROM r JOIN copies USING (country_code)
