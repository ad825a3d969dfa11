-- Every fact row with its location: the fact is built from silver, so these are
-- silver's own values.
WITH silver AS (
    SELECT * REPLACE (CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout)
    FROM listings
    WHERE price_usd > 0
), sales AS (
    SELECT * FROM silver WHERE listing_type = 'Sale'
)
SELECT listing_id, listing_type, price_usd, price_per_sqr, rooms, region, district FROM silver
