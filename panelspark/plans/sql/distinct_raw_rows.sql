-- Each distinct raw row once, with its number of copies.
SELECT countrycode, country, region, year, pop, gdppc, run_id, loaded_at, CAST(COUNT(*) AS BIGINT) AS copies
FROM panel_raw
GROUP BY ALL
