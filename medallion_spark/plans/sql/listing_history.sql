-- Longest runs of consecutive scrapes of a region that show a listing in the same state.
WITH scrape AS (
    SELECT region, scraped_on, row_number() OVER w AS place, lead(scraped_on) OVER w AS after
    FROM (SELECT DISTINCT region, scraped_on FROM region_sightings)
    WINDOW w AS (PARTITION BY region ORDER BY scraped_on)
), seen AS (
    SELECT region, scraped_on, listing_id, arg_max_null(price_usd, (seen_at, sighting_id)) AS price_usd,
           arg_max_null(listing_type, (seen_at, sighting_id)) AS listing_type
    FROM region_sightings GROUP BY ALL
), placed AS (
    SELECT *, place - row_number() OVER (PARTITION BY region, listing_id, price_usd, listing_type ORDER BY place) AS island
    FROM seen JOIN scrape USING (region, scraped_on)
)
SELECT region, listing_id, min(scraped_on) AS valid_from, arg_max_null(after, scraped_on) AS valid_to, price_usd, listing_type
FROM placed GROUP BY region, listing_id, price_usd, listing_type, island
