-- Largest finite total GDP per (code, name) over complete rows of any year.
WITH staged AS (
    SELECT countrycode AS country_code,
           CASE WHEN country = 'Taiwan, Province of China' THEN 'Taiwan' ELSE country END AS country,
           region,
           year,
           CASE WHEN isfinite(gdppc) THEN CAST(round(gdppc) AS BIGINT) END AS gdp_per_capita,
           CASE WHEN isfinite(pop) THEN CAST(round(pop) AS BIGINT) END AS population
    FROM panel_raw
)
SELECT country_code, country,
       max(CASE WHEN isfinite(CAST(gdp_per_capita AS DOUBLE) * CAST(population AS DOUBLE) * 1000.0)
                THEN CAST(gdp_per_capita AS DOUBLE) * CAST(population AS DOUBLE) * 1000.0 END) AS peak_gdp
FROM staged
WHERE gdp_per_capita IS NOT NULL AND population IS NOT NULL
GROUP BY country_code, country
