-- Location names whose normal form (NFC, lower case, trimmed, inner white space made
-- one space) is shared by two or more raw spellings.
WITH raw AS (
    SELECT 'region' AS column_name, region AS raw, count(*) AS n FROM listings WHERE region IS NOT NULL GROUP BY region
    UNION ALL
    SELECT 'district', district, count(*) FROM listings WHERE district IS NOT NULL GROUP BY district
)
SELECT column_name,
       trim(regexp_replace(lower(nfc_normalize(raw)), '\s+', ' ', 'g')) AS normal_form,
       count(*) AS spellings, sum(n) AS rows
FROM raw
GROUP BY 1, 2
HAVING count(*) >= 2
