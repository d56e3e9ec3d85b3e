-- One row: year groups, distinct group sizes, their spread and the balanced-panel verdict.
WITH staged AS (
    SELECT countrycode AS country_code,
           CASE WHEN country = 'Taiwan, Province of China' THEN 'Taiwan' ELSE country END AS country,
           region,
           year,
           CASE WHEN isfinite(gdppc) THEN CAST(round(gdppc) AS BIGINT) END AS gdp_per_capita,
           CASE WHEN isfinite(pop) THEN CAST(round(pop) AS BIGINT) END AS population
    FROM panel_raw
)
, sizes AS (SELECT year, COUNT(*) AS n FROM staged GROUP BY year)
SELECT CAST(COUNT(*) AS BIGINT) AS year_groups, CAST(COUNT(DISTINCT n) AS BIGINT) AS distinct_sizes,
       CAST(MIN(n) AS BIGINT) AS min_rows, CAST(MAX(n) AS BIGINT) AS max_rows,
       CAST(CASE WHEN COUNT(DISTINCT n) = 1 THEN 0 ELSE 1 END AS BIGINT) AS violations,
       COUNT(DISTINCT n) = 1 AS passed
FROM sizes
