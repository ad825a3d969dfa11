-- Fact rows per exact listing type segment (null its own).
SELECT listing_type, count(*) AS rows
FROM listings
WHERE price_usd > 0
GROUP BY listing_type
