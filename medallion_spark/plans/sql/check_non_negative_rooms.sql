-- Silver listings with a negative room count.
WITH silver AS (
    SELECT * REPLACE (CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout)
    FROM listings
    WHERE price_usd > 0
)
SELECT 'non_negative_rooms' AS "check", count(*) FILTER (WHERE rooms < 0) AS observed, NULL::BIGINT AS baseline, NULL::DOUBLE AS ratio,
       CASE WHEN count(*) FILTER (WHERE rooms < 0) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM silver
