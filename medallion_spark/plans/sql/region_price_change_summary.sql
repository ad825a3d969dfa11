-- Share of re-scraped listings whose price moved, and the median move.
WITH seen AS (
    SELECT region, scraped_on, listing_id, arg_max(price_usd, (seen_at, sighting_id)) AS price
    FROM region_sightings WHERE price_usd > 0 GROUP BY ALL
), pair AS (
    SELECT region, CAST(date_trunc('week', scraped_on) AS DATE) AS week_start, CAST(price AS DOUBLE) AS price,
           CAST(lag(price) OVER (PARTITION BY region, listing_id ORDER BY scraped_on) AS DOUBLE) AS old
    FROM seen
)
SELECT region, week_start, count(*) AS rescraped, count(*) FILTER (price <> old) AS moved,
       count(*) FILTER (price <> old) / count(*) AS moved_share,
       quantile_cont((price - old) / old * 100, 0.5) FILTER (price <> old) AS median_move_pct
FROM pair WHERE old IS NOT NULL
GROUP BY 1, 2
