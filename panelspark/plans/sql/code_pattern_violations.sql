-- Codes that are not exactly three capitals A to Z, with their rows.
WITH staged AS (
    SELECT countrycode AS country_code,
           CASE WHEN country = 'Taiwan, Province of China' THEN 'Taiwan' ELSE country END AS country,
           region,
           year,
           CASE WHEN isfinite(gdppc) THEN CAST(round(gdppc) AS BIGINT) END AS gdp_per_capita,
           CASE WHEN isfinite(pop) THEN CAST(round(pop) AS BIGINT) END AS population
    FROM panel_raw
)
SELECT country_code, CAST(COUNT(*) AS BIGINT) AS rows
FROM staged
WHERE country_code IS NOT NULL AND NOT regexp_full_match(country_code, '[A-Z]{3}')
GROUP BY country_code
