-- Per room count, median sale price with and without a mentioned metro, and the gap.
WITH silver AS (
    SELECT * REPLACE (CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout)
    FROM listings
    WHERE price_usd > 0
), sales AS (
    SELECT * FROM silver WHERE listing_type = 'Sale'
), split AS (
    SELECT rooms, count(*) AS listings,
           quantile_cont(CAST(price_usd AS DOUBLE), 0.5) FILTER (WHERE near_metro_mentioned) AS median_price_metro,
           quantile_cont(CAST(price_usd AS DOUBLE), 0.5) FILTER (WHERE NOT near_metro_mentioned) AS median_price_no_metro
    FROM sales
    WHERE near_metro_mentioned IS NOT NULL
    GROUP BY rooms
)
SELECT rooms, listings, median_price_metro, median_price_no_metro,
       (median_price_metro - median_price_no_metro) / median_price_no_metro * 100 AS gap_percentage
FROM split
