-- Row counts of the four gold tables built from silver.
WITH silver AS (
    SELECT * REPLACE (CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout)
    FROM listings
    WHERE price_usd > 0
)
SELECT 'dim_property' AS table_name,
       (SELECT count(*) FROM (SELECT DISTINCT housing_type, building_type, layout, bathroom, furnished, renovation FROM silver)) AS rows
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM (SELECT DISTINCT region, district FROM silver))
UNION ALL SELECT 'fact_listing', (SELECT count(*) FROM silver)
UNION ALL SELECT 'dim_listing_attributes', (SELECT count(*) FROM silver)
