-- Share of listings still online after so many days, stays that go on included.
WITH scrape AS (
    SELECT region, scraped_on, lead(scraped_on) OVER (PARTITION BY region ORDER BY scraped_on) AS after,
           min(scraped_on) OVER (PARTITION BY region) AS first, max(scraped_on) OVER (PARTITION BY region) AS last
    FROM (SELECT DISTINCT region, scraped_on FROM region_sightings)
), stay AS (
    SELECT region, listing_id, min(scraped_on) AS begun, max(scraped_on) AS scraped_on,
           arg_max_null(listing_type, (seen_at, sighting_id)) AS listing_type
    FROM region_sightings GROUP BY ALL
), length AS (
    SELECT region, listing_type, coalesce(after, last) - begun AS days, after IS NOT NULL AS over
    FROM stay JOIN scrape USING (region, scraped_on) WHERE begun > first
), step AS (
    SELECT e.region, e.listing_type, e.days, count(*) AS at_risk, count(*) FILTER (l.over AND l.days = e.days) AS ended
    FROM (SELECT DISTINCT region, listing_type, days FROM length WHERE over) e
    JOIN length l ON l.region = e.region AND l.listing_type IS NOT DISTINCT FROM e.listing_type AND l.days >= e.days
    GROUP BY ALL
)
SELECT region, listing_type, CAST(days AS INTEGER) AS days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY region, listing_type ORDER BY days) AS share_online
FROM step
