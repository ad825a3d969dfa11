-- Listings that appear, change price or disappear between consecutive scrapes of a region.
WITH seen AS (
    SELECT region, scraped_on, listing_id, arg_max_null(price_usd, (seen_at, sighting_id)) AS price
    FROM region_sightings GROUP BY ALL
), scrape AS (
    SELECT region, scraped_on, lag(scraped_on) OVER (PARTITION BY region ORDER BY scraped_on) AS before
    FROM (SELECT DISTINCT region, scraped_on FROM region_sightings)
), later AS (
    SELECT s.region, s.scraped_on AS day, x.listing_id, x.price FROM scrape s
    JOIN seen x USING (region, scraped_on) WHERE s.before IS NOT NULL
), earlier AS (
    SELECT s.region, s.scraped_on AS day, x.listing_id, x.price FROM scrape s
    JOIN seen x ON x.region = s.region AND x.scraped_on = s.before
)
SELECT region, CAST(date_trunc('week', day) AS DATE) AS week_start,
       count(*) FILTER (earlier.listing_id IS NULL) AS appeared,
       count(*) FILTER (earlier.price <> later.price) AS price_changed,
       count(*) FILTER (later.listing_id IS NULL) AS disappeared
FROM later FULL JOIN earlier USING (region, day, listing_id)
GROUP BY 1, 2
