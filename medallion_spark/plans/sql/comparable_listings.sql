WITH offered AS (
    SELECT * FROM listings
    WHERE price_usd > 0 AND total_area_m2 > 0 AND price_per_sqr > 0 AND region IS NOT NULL AND district IS NOT NULL
      AND listing_type IS NOT NULL AND rooms IS NOT NULL AND floor IS NOT NULL
), ranked AS (
    SELECT a.listing_id, b.listing_id AS other, b.price_per_sqr::DOUBLE AS unit_price,
           row_number() OVER (PARTITION BY a.listing_id ORDER BY abs(a.total_area_m2 - b.total_area_m2),
                              abs(a.floor - b.floor), b.listing_id) AS place
    FROM offered a JOIN offered b USING (region, district, listing_type, rooms)
    WHERE a.listing_id <> b.listing_id
), nearest AS (
    SELECT listing_id, list(other ORDER BY place) AS comparables, median(unit_price) AS unit_price
    FROM ranked WHERE place <= 5 GROUP BY listing_id
)
SELECT listing_id, coalesce(comparables, []) AS comparables, unit_price * total_area_m2::DOUBLE AS suggested_price,
       price_usd::DOUBLE / (unit_price * total_area_m2::DOUBLE) AS ratio
FROM offered LEFT JOIN nearest USING (listing_id)
