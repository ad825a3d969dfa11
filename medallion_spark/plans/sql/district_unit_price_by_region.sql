-- Median sale unit price per (region, district) with over 100 sale listings.
WITH silver AS (
    SELECT * REPLACE (CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout)
    FROM listings
    WHERE price_usd > 0
), sales AS (
    SELECT * FROM silver WHERE listing_type = 'Sale'
)
SELECT region, district, count(*) AS listings,
       quantile_cont(CAST(price_per_sqr AS DOUBLE), 0.5) AS median_usd_per_sqr
FROM sales
GROUP BY region, district
HAVING count(*) > 100
