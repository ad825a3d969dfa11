-- Listings priced over three times, or under a third of, the median of their market.
WITH market AS (
    SELECT region, district, listing_type,
           quantile_cont(CAST(price_per_sqr AS DECIMAL(14, 3)), 0.5) AS middle
    FROM listings WHERE price_usd > 0
    GROUP BY ALL HAVING count(*) > 100
)
SELECT l.listing_id, l.region, l.district, l.listing_type, l.price_usd, l.price_per_sqr,
       CAST(m.middle AS DOUBLE) AS district_median, CAST(l.price_per_sqr AS DOUBLE) / CAST(m.middle AS DOUBLE) AS ratio
FROM listings l JOIN market m
  ON l.region IS NOT DISTINCT FROM m.region AND l.district IS NOT DISTINCT FROM m.district
 AND l.listing_type IS NOT DISTINCT FROM m.listing_type
WHERE l.price_usd > 0 AND m.middle > 0 AND (l.price_per_sqr > 3 * m.middle OR l.price_per_sqr * 3 < m.middle)
