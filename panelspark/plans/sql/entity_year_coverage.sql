-- Per code: span of years, missing years inside it, complete years and rows.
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
    SELECT country_code, MIN(year) AS first_year, MAX(year) AS last_year, COUNT(DISTINCT year) AS distinct_years,
           COUNT(DISTINCT CASE WHEN gdp_per_capita IS NOT NULL AND population IS NOT NULL THEN year END) AS complete_years,
           COUNT(*) AS row_count
    FROM staged WHERE country_code IS NOT NULL AND year BETWEEN 1 AND 2024 GROUP BY country_code
)
SELECT country_code, first_year, last_year, CAST(distinct_years AS BIGINT) AS distinct_years,
       CAST(last_year - first_year + 1 - distinct_years AS BIGINT) AS missing_years,
       CAST(complete_years AS BIGINT) AS complete_years, CAST(row_count AS BIGINT) AS row_count
FROM g
