-- Every distinct failing feed field with its raw text.
SELECT DISTINCT file_id, line_no, column_name, raw_value FROM (
    SELECT file_id, line_no, 'price_usd' AS column_name, price_usd AS raw_value FROM feed_rows WHERE (price_usd IS NOT NULL AND (CASE WHEN regexp_full_match(price_usd, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(trim(price_usd) AS DECIMAL(12,2)) END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'price_per_sqr' AS column_name, price_per_sqr AS raw_value FROM feed_rows WHERE (price_per_sqr IS NOT NULL AND (CASE WHEN regexp_full_match(price_per_sqr, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(trim(price_per_sqr) AS DECIMAL(10,2)) END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'listing_type' AS column_name, listing_type AS raw_value FROM feed_rows WHERE (listing_type IS NOT NULL AND length(listing_type) > 4)
    UNION ALL
    SELECT file_id, line_no, 'commission' AS column_name, commission AS raw_value FROM feed_rows WHERE (commission IS NOT NULL AND (CASE WHEN lower(trim(commission)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(commission)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'negotiable' AS column_name, negotiable AS raw_value FROM feed_rows WHERE (negotiable IS NOT NULL AND (CASE WHEN lower(trim(negotiable)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(negotiable)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'published_date' AS column_name, published_date AS raw_value FROM feed_rows WHERE (published_date IS NOT NULL AND (CASE WHEN regexp_full_match(published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(published_date AS DATE) END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'date_scraped' AS column_name, date_scraped AS raw_value FROM feed_rows WHERE (date_scraped IS NOT NULL AND (CASE WHEN regexp_full_match(date_scraped, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_scraped AS DATE) END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'housing_type' AS column_name, housing_type AS raw_value FROM feed_rows WHERE (housing_type IS NOT NULL AND length(housing_type) > 15)
    UNION ALL
    SELECT file_id, line_no, 'rooms' AS column_name, rooms AS raw_value FROM feed_rows WHERE (rooms IS NOT NULL AND (CASE WHEN regexp_full_match(rooms, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(rooms) AS INTEGER) END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'total_area_m2' AS column_name, total_area_m2 AS raw_value FROM feed_rows WHERE (total_area_m2 IS NOT NULL AND (CASE WHEN regexp_full_match(total_area_m2, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(trim(total_area_m2) AS DECIMAL(10,2)) END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'floor' AS column_name, floor AS raw_value FROM feed_rows WHERE (floor IS NOT NULL AND (CASE WHEN regexp_full_match(floor, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(floor) AS INTEGER) END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'total_floors' AS column_name, total_floors AS raw_value FROM feed_rows WHERE (total_floors IS NOT NULL AND (CASE WHEN regexp_full_match(total_floors, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(total_floors) AS INTEGER) END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'build_year' AS column_name, build_year AS raw_value FROM feed_rows WHERE (build_year IS NOT NULL AND (CASE WHEN regexp_full_match(build_year, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(build_year) AS INTEGER) END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'age' AS column_name, age AS raw_value FROM feed_rows WHERE (age IS NOT NULL AND (CASE WHEN regexp_full_match(age, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(age) AS INTEGER) END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'ceiling_height' AS column_name, ceiling_height AS raw_value FROM feed_rows WHERE (ceiling_height IS NOT NULL AND (CASE WHEN regexp_full_match(ceiling_height, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(trim(ceiling_height) AS DECIMAL(3,2)) END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'furnished' AS column_name, furnished AS raw_value FROM feed_rows WHERE (furnished IS NOT NULL AND (CASE WHEN lower(trim(furnished)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(furnished)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'amenity_air_conditioning' AS column_name, amenity_air_conditioning AS raw_value FROM feed_rows WHERE (amenity_air_conditioning IS NOT NULL AND (CASE WHEN lower(trim(amenity_air_conditioning)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(amenity_air_conditioning)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'amenity_balcony' AS column_name, amenity_balcony AS raw_value FROM feed_rows WHERE (amenity_balcony IS NOT NULL AND (CASE WHEN lower(trim(amenity_balcony)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(amenity_balcony)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'amenity_cable_tv' AS column_name, amenity_cable_tv AS raw_value FROM feed_rows WHERE (amenity_cable_tv IS NOT NULL AND (CASE WHEN lower(trim(amenity_cable_tv)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(amenity_cable_tv)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'amenity_internet' AS column_name, amenity_internet AS raw_value FROM feed_rows WHERE (amenity_internet IS NOT NULL AND (CASE WHEN lower(trim(amenity_internet)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(amenity_internet)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'amenity_kitchen' AS column_name, amenity_kitchen AS raw_value FROM feed_rows WHERE (amenity_kitchen IS NOT NULL AND (CASE WHEN lower(trim(amenity_kitchen)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(amenity_kitchen)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'amenity_refrigerator' AS column_name, amenity_refrigerator AS raw_value FROM feed_rows WHERE (amenity_refrigerator IS NOT NULL AND (CASE WHEN lower(trim(amenity_refrigerator)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(amenity_refrigerator)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'amenity_tv' AS column_name, amenity_tv AS raw_value FROM feed_rows WHERE (amenity_tv IS NOT NULL AND (CASE WHEN lower(trim(amenity_tv)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(amenity_tv)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'amenity_telephone' AS column_name, amenity_telephone AS raw_value FROM feed_rows WHERE (amenity_telephone IS NOT NULL AND (CASE WHEN lower(trim(amenity_telephone)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(amenity_telephone)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'amenity_washing_machine' AS column_name, amenity_washing_machine AS raw_value FROM feed_rows WHERE (amenity_washing_machine IS NOT NULL AND (CASE WHEN lower(trim(amenity_washing_machine)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(amenity_washing_machine)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'nearby_bus_stop' AS column_name, nearby_bus_stop AS raw_value FROM feed_rows WHERE (nearby_bus_stop IS NOT NULL AND (CASE WHEN lower(trim(nearby_bus_stop)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_bus_stop)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'nearby_cafe' AS column_name, nearby_cafe AS raw_value FROM feed_rows WHERE (nearby_cafe IS NOT NULL AND (CASE WHEN lower(trim(nearby_cafe)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_cafe)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'nearby_clinic' AS column_name, nearby_clinic AS raw_value FROM feed_rows WHERE (nearby_clinic IS NOT NULL AND (CASE WHEN lower(trim(nearby_clinic)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_clinic)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'nearby_entertainment' AS column_name, nearby_entertainment AS raw_value FROM feed_rows WHERE (nearby_entertainment IS NOT NULL AND (CASE WHEN lower(trim(nearby_entertainment)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_entertainment)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'nearby_green_area' AS column_name, nearby_green_area AS raw_value FROM feed_rows WHERE (nearby_green_area IS NOT NULL AND (CASE WHEN lower(trim(nearby_green_area)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_green_area)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'nearby_hospital' AS column_name, nearby_hospital AS raw_value FROM feed_rows WHERE (nearby_hospital IS NOT NULL AND (CASE WHEN lower(trim(nearby_hospital)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_hospital)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'nearby_kindergarten' AS column_name, nearby_kindergarten AS raw_value FROM feed_rows WHERE (nearby_kindergarten IS NOT NULL AND (CASE WHEN lower(trim(nearby_kindergarten)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_kindergarten)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'nearby_park' AS column_name, nearby_park AS raw_value FROM feed_rows WHERE (nearby_park IS NOT NULL AND (CASE WHEN lower(trim(nearby_park)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_park)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'nearby_parking' AS column_name, nearby_parking AS raw_value FROM feed_rows WHERE (nearby_parking IS NOT NULL AND (CASE WHEN lower(trim(nearby_parking)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_parking)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'nearby_playground' AS column_name, nearby_playground AS raw_value FROM feed_rows WHERE (nearby_playground IS NOT NULL AND (CASE WHEN lower(trim(nearby_playground)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_playground)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'nearby_restaurant' AS column_name, nearby_restaurant AS raw_value FROM feed_rows WHERE (nearby_restaurant IS NOT NULL AND (CASE WHEN lower(trim(nearby_restaurant)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_restaurant)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'nearby_school' AS column_name, nearby_school AS raw_value FROM feed_rows WHERE (nearby_school IS NOT NULL AND (CASE WHEN lower(trim(nearby_school)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_school)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'nearby_shops' AS column_name, nearby_shops AS raw_value FROM feed_rows WHERE (nearby_shops IS NOT NULL AND (CASE WHEN lower(trim(nearby_shops)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_shops)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'nearby_supermarket' AS column_name, nearby_supermarket AS raw_value FROM feed_rows WHERE (nearby_supermarket IS NOT NULL AND (CASE WHEN lower(trim(nearby_supermarket)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_supermarket)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
    UNION ALL
    SELECT file_id, line_no, 'near_metro_mentioned' AS column_name, near_metro_mentioned AS raw_value FROM feed_rows WHERE (near_metro_mentioned IS NOT NULL AND (CASE WHEN lower(trim(near_metro_mentioned)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(near_metro_mentioned)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)
)
