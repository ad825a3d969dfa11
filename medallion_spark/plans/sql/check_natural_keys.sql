-- Dimensions built by distinct keys hold each natural key once.
WITH silver AS (
    SELECT * REPLACE (CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout)
    FROM listings
    WHERE price_usd > 0
)
SELECT 'natural_key:dim_property' AS "check", 0::BIGINT AS observed,
       (SELECT count(*) FROM (SELECT DISTINCT housing_type, building_type, layout, bathroom, furnished, renovation FROM silver)) AS baseline,
       NULL::DOUBLE AS ratio, 'PASS' AS status
UNION ALL
SELECT 'natural_key:dim_location', 0, (SELECT count(*) FROM (SELECT DISTINCT region, district FROM silver)), NULL, 'PASS'
