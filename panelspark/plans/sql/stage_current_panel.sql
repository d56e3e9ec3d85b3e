-- Staging of the current panel: the latest version of each key, renamed, recoded and rounded.
WITH ranked AS (
    SELECT *,
           ROW_NUMBER() OVER (PARTITION BY countrycode, year
                              ORDER BY loaded_at DESC, run_id DESC, gdppc DESC NULLS LAST, pop DESC NULLS LAST,
                                       country DESC NULLS LAST, region DESC NULLS LAST) AS rn
    FROM panel_raw
)
SELECT countrycode AS country_code,
       CASE WHEN country = 'Taiwan, Province of China' THEN 'Taiwan' ELSE country END AS country,
       region,
       year,
       CASE WHEN isfinite(gdppc) THEN CAST(round(gdppc) AS BIGINT) END AS gdp_per_capita,
       CASE WHEN isfinite(pop) THEN CAST(round(pop) AS BIGINT) END AS population
FROM ranked
WHERE rn = 1
