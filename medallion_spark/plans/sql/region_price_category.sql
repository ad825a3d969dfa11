-- Each region's median sale unit price against the mean of the regional medians.
WITH silver AS (
    SELECT * REPLACE (CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout)
    FROM listings
    WHERE price_usd > 0
), sales AS (
    SELECT * FROM silver WHERE listing_type = 'Sale'
), medians AS (
    SELECT region, quantile_cont(CAST(price_per_sqr AS DOUBLE), 0.5) AS median_usd_per_sqr
    FROM sales
    GROUP BY region
)
SELECT region,
       median_usd_per_sqr,
       CASE WHEN median_usd_per_sqr > avg(median_usd_per_sqr) OVER () THEN 'Above Average'
            ELSE 'Below Average' END AS price_per_sqr_category,
       avg(median_usd_per_sqr) OVER () AS average_price
FROM medians
