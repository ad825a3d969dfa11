-- Per-region sale and rent counts aligned by a full outer join; null regions never match.
WITH silver AS (
    SELECT * REPLACE (CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout)
    FROM listings
    WHERE price_usd > 0
), sales AS (
    SELECT * FROM silver WHERE listing_type = 'Sale'
), sale_counts AS (
    SELECT region, count(*) AS n FROM silver WHERE listing_type = 'Sale' GROUP BY region
), rent_counts AS (
    SELECT region, count(*) AS n FROM silver WHERE listing_type = 'Rent' GROUP BY region
), aligned AS (
    SELECT coalesce(s.region, r.region) AS region,
           coalesce(s.n, 0) AS sale_count,
           coalesce(r.n, 0) AS rent_count
    FROM sale_counts s FULL OUTER JOIN rent_counts r ON s.region = r.region
)
SELECT region, sale_count, rent_count FROM aligned
