-- Bronze listings with a price of zero or below.
SELECT 'positive_price' AS "check", count(*) FILTER (WHERE price_usd <= 0) AS observed, NULL::BIGINT AS baseline, NULL::DOUBLE AS ratio,
       CASE WHEN count(*) FILTER (WHERE price_usd <= 0) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM listings
