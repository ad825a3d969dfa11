-- Distinct property combinations against fact rows.
WITH silver AS (
    SELECT * REPLACE (CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout)
    FROM listings
    WHERE price_usd > 0
), c AS (
    SELECT (SELECT count(*) FROM (SELECT DISTINCT housing_type, building_type, layout, bathroom, furnished, renovation FROM silver)) AS d,
           (SELECT count(*) FROM silver) AS f
)
SELECT 'dimension_ratio' AS "check", d AS observed, f AS baseline,
       CASE WHEN f = 0 THEN NULL ELSE CAST(round(CAST(d AS DECIMAL(20,0)) / f, 3) AS DOUBLE) END AS ratio,
       CASE WHEN f = 0 OR d > 0.5 * f THEN 'FAIL' ELSE 'PASS' END AS status
FROM c
