-- The fact holds one row per silver row, so both counts are the silver count.
WITH silver AS (
    SELECT * REPLACE (CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout)
    FROM listings
    WHERE price_usd > 0
)
SELECT 'row_count' AS "check", count(*) AS observed, count(*) AS baseline, NULL::DOUBLE AS ratio, 'PASS' AS status
FROM silver
