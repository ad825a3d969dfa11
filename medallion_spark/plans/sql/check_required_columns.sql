-- Missing listing ids and prices in the raw feed.
SELECT 'not_null:listing_id' AS "check", count(*) FILTER (WHERE listing_id IS NULL) AS observed, NULL::BIGINT AS baseline, NULL::DOUBLE AS ratio,
       CASE WHEN count(*) FILTER (WHERE listing_id IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM feed_rows
UNION ALL
SELECT 'not_null:price_usd', count(*) FILTER (WHERE price_usd IS NULL), NULL, NULL,
       CASE WHEN count(*) FILTER (WHERE price_usd IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END FROM feed_rows
