-- Silver listings built before 1900 or after 2026 (the year after 2025-12-31).
WITH silver AS (
    SELECT * REPLACE (CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout)
    FROM listings
    WHERE price_usd > 0
)
SELECT 'build_year_range' AS "check", count(*) FILTER (WHERE build_year < 1900 OR build_year > 2026) AS observed, NULL::BIGINT AS baseline, NULL::DOUBLE AS ratio,
       CASE WHEN count(*) FILTER (WHERE build_year < 1900 OR build_year > 2026) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM silver
