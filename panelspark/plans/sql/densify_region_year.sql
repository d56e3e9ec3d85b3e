-- Region x year grid of summed GDP over complete rows; NULL where a cell has none.
WITH staged AS (
    SELECT countrycode AS country_code,
           CASE WHEN country = 'Taiwan, Province of China' THEN 'Taiwan' ELSE country END AS country,
           region,
           year,
           CASE WHEN isfinite(gdppc) THEN CAST(round(gdppc) AS BIGINT) END AS gdp_per_capita,
           CASE WHEN isfinite(pop) THEN CAST(round(pop) AS BIGINT) END AS population
    FROM panel_raw
),
cal AS (SELECT * FROM staged WHERE year BETWEEN 1 AND 2024),
known AS (
    SELECT region, year,
           CAST(SUM(CASE WHEN gdp_per_capita IS NOT NULL AND population IS NOT NULL
                         THEN gdp_per_capita * population * 1000 END) AS BIGINT) AS gdp
    FROM cal GROUP BY region, year
),
regions AS (SELECT DISTINCT region FROM cal),
years AS (SELECT unnest(range((SELECT min(year) FROM cal), (SELECT max(year) FROM cal) + 1)) AS year),
grid AS (
    SELECT r.region, y.year, k.gdp
    FROM regions r CROSS JOIN years y
    LEFT JOIN known k ON k.region IS NOT DISTINCT FROM r.region AND k.year = y.year
),
bounds AS (
    SELECT g.region, g.year, g.gdp,
           (SELECT max(k.year) FROM known k WHERE k.gdp IS NOT NULL
              AND k.region IS NOT DISTINCT FROM g.region AND k.year <= g.year) AS py,
           (SELECT min(k.year) FROM known k WHERE k.gdp IS NOT NULL
              AND k.region IS NOT DISTINCT FROM g.region AND k.year >= g.year) AS ny
    FROM grid g
)
SELECT make_date(CAST(year AS INT), 1, 1) AS year, region, gdp FROM grid
