-- Staging keys held by more than one row, with their distinct versions.
WITH staged AS (
    SELECT countrycode AS country_code,
           CASE WHEN country = 'Taiwan, Province of China' THEN 'Taiwan' ELSE country END AS country,
           region,
           year,
           CASE WHEN isfinite(gdppc) THEN CAST(round(gdppc) AS BIGINT) END AS gdp_per_capita,
           CASE WHEN isfinite(pop) THEN CAST(round(pop) AS BIGINT) END AS population
    FROM panel_raw
)
, v AS (
    SELECT country_code, year, COUNT(*) AS versions
    FROM (SELECT DISTINCT country_code, year, country, region, gdp_per_capita, population FROM staged)
    GROUP BY ALL
),
k AS (SELECT country_code, year, COUNT(*) AS n FROM staged GROUP BY ALL)
SELECT k.country_code, k.year, CAST(k.n AS BIGINT) AS row_count, CAST(v.versions AS BIGINT) AS distinct_versions
FROM k JOIN v ON v.country_code IS NOT DISTINCT FROM k.country_code AND v.year IS NOT DISTINCT FROM k.year
WHERE k.n > 1
