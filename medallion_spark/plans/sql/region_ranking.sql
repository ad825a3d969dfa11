-- Sale listings per region, the median sale price rounded half to even, and the
-- competition rank by listing count.
WITH silver AS (
    SELECT * REPLACE (CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout)
    FROM listings
    WHERE price_usd > 0
), sales AS (
    SELECT * FROM silver WHERE listing_type = 'Sale'
)
SELECT region,
       count(*) AS listings,
       CAST(round_even(quantile_cont(CAST(price_usd AS DOUBLE), 0.5), 0) AS INTEGER) AS median,
       rank() OVER (ORDER BY count(*) DESC) AS rank
FROM sales
GROUP BY region
