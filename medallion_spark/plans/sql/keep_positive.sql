-- Listings with a positive price, all 50 columns unchanged.
SELECT * FROM listings WHERE price_usd > 0
