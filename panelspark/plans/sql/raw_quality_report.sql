-- Raw-layer rules over the raw panel: violations per rule and whether it passed.
WITH counts AS (
    SELECT COUNT(*) FILTER (WHERE countrycode IS NULL) AS v1,
           COUNT(*) FILTER (WHERE country IS NULL) AS v2,
           COUNT(*) FILTER (WHERE region IS NULL) AS v3,
           COUNT(*) FILTER (WHERE year IS NULL) AS v4,
           COUNT(*) FILTER (WHERE year <= 0) AS v5,
           COUNT(*) FILTER (WHERE NOT isnan(pop) AND pop < 0) AS v6,
           COUNT(*) FILTER (WHERE NOT isnan(gdppc) AND gdppc < 0) AS v7,
           COUNT(*) FILTER (WHERE pop IS NOT NULL AND NOT (isfinite(pop) AND pop = floor(pop))) AS v8,
           COUNT(*) FILTER (WHERE gdppc IS NOT NULL AND NOT (isfinite(gdppc) AND gdppc = floor(gdppc))) AS v9
    FROM panel_raw
),
long AS (UNPIVOT counts ON v1, v2, v3, v4, v5, v6, v7, v8, v9 INTO NAME k VALUE violations)
SELECT r.rule_id, r.check_name, r.column_name, CAST(l.violations AS BIGINT) AS violations, l.violations = 0 AS passed
FROM check_rules r JOIN long l ON l.k = 'v' || CAST(r.rule_id AS VARCHAR)
WHERE r.table_name = 'raw'
