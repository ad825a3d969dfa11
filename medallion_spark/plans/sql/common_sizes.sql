-- The ten most frequent (floor area, rooms) pairs among sale listings.
WITH silver AS (
    SELECT * REPLACE (CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout)
    FROM listings
    WHERE price_usd > 0
), sales AS (
    SELECT * FROM silver WHERE listing_type = 'Sale'
)
SELECT total_area_m2, rooms, count(*) AS listings
FROM sales
GROUP BY total_area_m2, rooms
ORDER BY listings DESC, total_area_m2 ASC NULLS LAST, rooms ASC NULLS LAST
LIMIT 10
