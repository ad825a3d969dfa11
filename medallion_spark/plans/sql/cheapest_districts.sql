-- The five district names with the lowest median sale unit price among those with
-- over 100 sale listings; a null median last, ties by district.
WITH silver AS (
    SELECT * REPLACE (CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout)
    FROM listings
    WHERE price_usd > 0
), sales AS (
    SELECT * FROM silver WHERE listing_type = 'Sale'
)
SELECT district, quantile_cont(CAST(price_per_sqr AS DOUBLE), 0.5) AS median_usd_per_sqr
FROM sales
GROUP BY district
HAVING count(*) > 100
ORDER BY median_usd_per_sqr ASC NULLS LAST, district ASC NULLS LAST
LIMIT 5
