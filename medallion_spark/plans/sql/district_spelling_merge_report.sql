-- Location dimension rows that one normal form of region and district would merge.
WITH place AS (
    SELECT region, district, count(*) AS n FROM listings WHERE price_usd > 0 GROUP BY ALL
)
SELECT trim(regexp_replace(lower(nfc_normalize(region)), '\s+', ' ', 'g')) AS region,
       trim(regexp_replace(lower(nfc_normalize(district)), '\s+', ' ', 'g')) AS district,
       count(*) AS dimension_rows, sum(n) AS listings
FROM place GROUP BY 1, 2 HAVING count(*) >= 2
