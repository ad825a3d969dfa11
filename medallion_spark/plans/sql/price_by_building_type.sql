-- Sale listings, median price and median unit price per building type.
WITH silver AS (
    SELECT * REPLACE (CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout)
    FROM listings
    WHERE price_usd > 0
), sales AS (
    SELECT * FROM silver WHERE listing_type = 'Sale'
)
SELECT building_type, count(*) AS listings,
       quantile_cont(CAST(price_usd AS DOUBLE), 0.5) AS median_price,
       quantile_cont(CAST(price_per_sqr AS DOUBLE), 0.5) AS median_price_per_sqr
FROM sales
GROUP BY building_type
