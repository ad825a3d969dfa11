-- The bronze table is not empty.
SELECT 'not_empty' AS "check", count(*) AS observed, NULL::BIGINT AS baseline, NULL::DOUBLE AS ratio,
       CASE WHEN count(*) = 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM listings
