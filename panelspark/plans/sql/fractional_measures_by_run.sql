-- Per run: rows and rows whose measures are not whole numbers (NaN and infinity included).
SELECT run_id, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE pop IS NOT NULL AND NOT (isfinite(pop) AND pop = floor(pop))) AS BIGINT) AS fractional_pop,
       CAST(COUNT(*) FILTER (WHERE gdppc IS NOT NULL AND NOT (isfinite(gdppc) AND gdppc = floor(gdppc))) AS BIGINT) AS fractional_gdppc
FROM panel_raw GROUP BY run_id
