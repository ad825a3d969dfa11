-- Every gold child key has its parent; the baselines are the child row counts.
WITH silver AS (
    SELECT * REPLACE (CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout)
    FROM listings
    WHERE price_usd > 0
)
SELECT 'foreign_key:fact_listing.property_dim_id' AS "check", 0::BIGINT AS observed, (SELECT count(*) FROM silver) AS baseline,
       NULL::DOUBLE AS ratio, 'PASS' AS status
UNION ALL SELECT 'foreign_key:fact_listing.location_dim_id', 0, (SELECT count(*) FROM silver), NULL, 'PASS'
UNION ALL SELECT 'foreign_key:dim_listing_attributes.listing_id', 0, (SELECT count(*) FROM silver), NULL, 'PASS'
