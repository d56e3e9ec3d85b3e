-- Dense yearly regional population; gaps carry the nearest earlier known total, edges 0.
WITH staged AS (
    SELECT countrycode AS country_code,
           CASE WHEN country = 'Taiwan, Province of China' THEN 'Taiwan' ELSE country END AS country,
           region,
           year,
           CASE WHEN isfinite(gdppc) THEN CAST(round(gdppc) AS BIGINT) END AS gdp_per_capita,
           CASE WHEN isfinite(pop) THEN CAST(round(pop) AS BIGINT) END AS population
    FROM panel_raw
)
, cal AS (SELECT *, coalesce(region, chr(0)) AS rkey FROM staged WHERE year BETWEEN 1 AND 2024),
cells AS (SELECT rkey, year, CAST(SUM(population) AS BIGINT) AS known FROM cal GROUP BY rkey, year),
regions AS (SELECT DISTINCT rkey FROM cal),
years AS (SELECT CAST(unnest(range((SELECT min(year) FROM cal), (SELECT max(year) FROM cal) + 1)) AS BIGINT) AS year),
dense AS (SELECT r.rkey, y.year, c.known FROM regions r CROSS JOIN years y LEFT JOIN cells c ON c.rkey = r.rkey AND c.year = y.year),
known AS (SELECT rkey, year, known FROM cells WHERE known IS NOT NULL),
prev AS (SELECT d.*, k.known AS prev_known FROM dense d ASOF LEFT JOIN known k ON d.rkey = k.rkey AND d.year >= k.year),
bounds AS (SELECT p.*, k.known AS next_known FROM prev p ASOF LEFT JOIN known k ON p.rkey = k.rkey AND p.year <= k.year)
SELECT make_date(CAST(year AS INT), 1, 1) AS year, CASE WHEN rkey = chr(0) THEN NULL ELSE rkey END AS region,
       CAST(CASE WHEN known IS NOT NULL THEN known
                 WHEN prev_known IS NULL OR next_known IS NULL THEN 0
                 ELSE prev_known END AS BIGINT) AS population
FROM bounds
