-- Every listing with the fixed load stamp 2025-12-31 23:00:00 UTC.
SELECT listing_id, TIMESTAMP '2025-12-31 23:00:00' AS dwh_created_date FROM listings
