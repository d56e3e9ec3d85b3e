-- Staging: rename, recode one name, round measures half away from zero; no row dropped.
WITH staged AS (
    SELECT countrycode AS country_code,
           CASE WHEN country = 'Taiwan, Province of China' THEN 'Taiwan' ELSE country END AS country,
           region,
           year,
           CASE WHEN isfinite(gdppc) THEN CAST(round(gdppc) AS BIGINT) END AS gdp_per_capita,
           CASE WHEN isfinite(pop) THEN CAST(round(pop) AS BIGINT) END AS population
    FROM panel_raw
)
SELECT * FROM staged
