-- Surplus feed rows over distinct listing ids (null counts as one value); warns only.
WITH c AS (SELECT count(*) - count(DISTINCT listing_id) - (CASE WHEN count(*) FILTER (WHERE listing_id IS NULL) > 0 THEN 1 ELSE 0 END) AS observed FROM feed_rows)
SELECT 'duplicate_ids' AS "check", observed, NULL::BIGINT AS baseline, NULL::DOUBLE AS ratio, CASE WHEN observed > 0 THEN 'WARN' ELSE 'PASS' END AS status FROM c
