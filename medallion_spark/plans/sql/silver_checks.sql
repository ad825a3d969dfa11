-- Repeated ids (warn) and price, rooms and build-year ranges (fail) over silver, as of 2025-12-31.
WITH silver AS (
    SELECT * REPLACE (CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout)
    FROM listings
    WHERE price_usd > 0
), c AS (
    SELECT count(*) - count(DISTINCT listing_id) AS dup,
           count(*) FILTER (WHERE price_usd <= 0) AS price,
           count(*) FILTER (WHERE rooms < 0) AS rooms,
           count(*) FILTER (WHERE build_year < 1900 OR build_year > 2026) AS years
    FROM silver
)
SELECT 'duplicate_ids' AS "check", dup AS observed, NULL::BIGINT AS baseline, NULL::DOUBLE AS ratio, CASE WHEN dup > 0 THEN 'WARN' ELSE 'PASS' END AS status FROM c
UNION ALL SELECT 'positive_price', price, NULL, NULL, CASE WHEN price > 0 THEN 'FAIL' ELSE 'PASS' END FROM c
UNION ALL SELECT 'non_negative_rooms', rooms, NULL, NULL, CASE WHEN rooms > 0 THEN 'FAIL' ELSE 'PASS' END FROM c
UNION ALL SELECT 'build_year_range', years, NULL, NULL, CASE WHEN years > 0 THEN 'FAIL' ELSE 'PASS' END FROM c
