-- Count, minimum, quartiles and maximum of sale prices per seller type.
WITH silver AS (
    SELECT * REPLACE (CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout)
    FROM listings
    WHERE price_usd > 0
), sales AS (
    SELECT * FROM silver WHERE listing_type = 'Sale'
)
SELECT seller_type, count(*) AS listings, min(price_usd) AS min_price,
       quantile_cont(CAST(price_usd AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(price_usd AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(price_usd AS DOUBLE), 0.75) AS q3,
       max(price_usd) AS max_price
FROM sales
GROUP BY seller_type
