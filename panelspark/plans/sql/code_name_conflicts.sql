-- Codes with more than one distinct name or region, with the sorted values.
WITH staged AS (
    SELECT countrycode AS country_code,
           CASE WHEN country = 'Taiwan, Province of China' THEN 'Taiwan' ELSE country END AS country,
           region,
           year,
           CASE WHEN isfinite(gdppc) THEN CAST(round(gdppc) AS BIGINT) END AS gdp_per_capita,
           CASE WHEN isfinite(pop) THEN CAST(round(pop) AS BIGINT) END AS population
    FROM panel_raw
)
, parts AS (
    SELECT country_code, 'country' AS column_name, list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)) AS value_list
    FROM staged GROUP BY country_code
    UNION ALL
    SELECT country_code, 'region', list_sort(list(DISTINCT region) FILTER (WHERE region IS NOT NULL))
    FROM staged GROUP BY country_code
)
SELECT country_code, column_name, CAST(len(value_list) AS BIGINT) AS distinct_values, value_list
FROM parts WHERE len(value_list) > 1
