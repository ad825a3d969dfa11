-- The layout column with the one misspelling corrected.
SELECT listing_id,
       CASE WHEN layout = 'adjacent_seperated' THEN 'adjacent_separated' ELSE layout END AS layout
FROM listings
