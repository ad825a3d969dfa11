-- In one region, the median sale price per room count and the change from the
-- previous room count present (null rooms last).
WITH silver AS (
    SELECT * REPLACE (CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout)
    FROM listings
    WHERE price_usd > 0
), sales AS (
    SELECT * FROM silver WHERE listing_type = 'Sale'
), medians AS (
    SELECT rooms, quantile_cont(CAST(price_usd AS DOUBLE), 0.5) AS current
    FROM sales
    WHERE region = 'Karadun City'
    GROUP BY rooms
), stepped AS (
    SELECT rooms, current, lag(current) OVER (ORDER BY rooms ASC NULLS LAST) AS previous
    FROM medians
)
SELECT rooms, current, previous,
       coalesce(CAST(round(CAST((current - previous) / previous * 100 AS DECIMAL(30, 10)), 2) AS VARCHAR), '') || '%'
           AS percentage_increase
FROM stepped
