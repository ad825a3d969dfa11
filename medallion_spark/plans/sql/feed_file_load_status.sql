-- Whether a strict all-or-nothing load accepts each landed file, and the first reason
-- it does not.
WITH per_file AS (
    SELECT file_id,
           count(*) FILTER (WHERE (price_usd IS NOT NULL AND (CASE WHEN regexp_full_match(price_usd, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(trim(price_usd) AS DECIMAL(12,2)) END) IS NULL) OR (price_per_sqr IS NOT NULL AND (CASE WHEN regexp_full_match(price_per_sqr, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(trim(price_per_sqr) AS DECIMAL(10,2)) END) IS NULL) OR (listing_type IS NOT NULL AND length(listing_type) > 4) OR (commission IS NOT NULL AND (CASE WHEN lower(trim(commission)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(commission)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (negotiable IS NOT NULL AND (CASE WHEN lower(trim(negotiable)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(negotiable)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (published_date IS NOT NULL AND (CASE WHEN regexp_full_match(published_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(published_date AS DATE) END) IS NULL) OR (date_scraped IS NOT NULL AND (CASE WHEN regexp_full_match(date_scraped, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_scraped AS DATE) END) IS NULL) OR (housing_type IS NOT NULL AND length(housing_type) > 15) OR (rooms IS NOT NULL AND (CASE WHEN regexp_full_match(rooms, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(rooms) AS INTEGER) END) IS NULL) OR (total_area_m2 IS NOT NULL AND (CASE WHEN regexp_full_match(total_area_m2, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(trim(total_area_m2) AS DECIMAL(10,2)) END) IS NULL) OR (floor IS NOT NULL AND (CASE WHEN regexp_full_match(floor, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(floor) AS INTEGER) END) IS NULL) OR (total_floors IS NOT NULL AND (CASE WHEN regexp_full_match(total_floors, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(total_floors) AS INTEGER) END) IS NULL) OR (build_year IS NOT NULL AND (CASE WHEN regexp_full_match(build_year, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(build_year) AS INTEGER) END) IS NULL) OR (age IS NOT NULL AND (CASE WHEN regexp_full_match(age, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(age) AS INTEGER) END) IS NULL) OR (ceiling_height IS NOT NULL AND (CASE WHEN regexp_full_match(ceiling_height, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(trim(ceiling_height) AS DECIMAL(3,2)) END) IS NULL) OR (furnished IS NOT NULL AND (CASE WHEN lower(trim(furnished)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(furnished)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (amenity_air_conditioning IS NOT NULL AND (CASE WHEN lower(trim(amenity_air_conditioning)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(amenity_air_conditioning)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (amenity_balcony IS NOT NULL AND (CASE WHEN lower(trim(amenity_balcony)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(amenity_balcony)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (amenity_cable_tv IS NOT NULL AND (CASE WHEN lower(trim(amenity_cable_tv)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(amenity_cable_tv)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (amenity_internet IS NOT NULL AND (CASE WHEN lower(trim(amenity_internet)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(amenity_internet)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (amenity_kitchen IS NOT NULL AND (CASE WHEN lower(trim(amenity_kitchen)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(amenity_kitchen)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (amenity_refrigerator IS NOT NULL AND (CASE WHEN lower(trim(amenity_refrigerator)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(amenity_refrigerator)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (amenity_tv IS NOT NULL AND (CASE WHEN lower(trim(amenity_tv)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(amenity_tv)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (amenity_telephone IS NOT NULL AND (CASE WHEN lower(trim(amenity_telephone)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(amenity_telephone)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (amenity_washing_machine IS NOT NULL AND (CASE WHEN lower(trim(amenity_washing_machine)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(amenity_washing_machine)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (nearby_bus_stop IS NOT NULL AND (CASE WHEN lower(trim(nearby_bus_stop)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_bus_stop)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (nearby_cafe IS NOT NULL AND (CASE WHEN lower(trim(nearby_cafe)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_cafe)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (nearby_clinic IS NOT NULL AND (CASE WHEN lower(trim(nearby_clinic)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_clinic)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (nearby_entertainment IS NOT NULL AND (CASE WHEN lower(trim(nearby_entertainment)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_entertainment)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (nearby_green_area IS NOT NULL AND (CASE WHEN lower(trim(nearby_green_area)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_green_area)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (nearby_hospital IS NOT NULL AND (CASE WHEN lower(trim(nearby_hospital)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_hospital)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (nearby_kindergarten IS NOT NULL AND (CASE WHEN lower(trim(nearby_kindergarten)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_kindergarten)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (nearby_park IS NOT NULL AND (CASE WHEN lower(trim(nearby_park)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_park)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (nearby_parking IS NOT NULL AND (CASE WHEN lower(trim(nearby_parking)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_parking)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (nearby_playground IS NOT NULL AND (CASE WHEN lower(trim(nearby_playground)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_playground)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (nearby_restaurant IS NOT NULL AND (CASE WHEN lower(trim(nearby_restaurant)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_restaurant)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (nearby_school IS NOT NULL AND (CASE WHEN lower(trim(nearby_school)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_school)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (nearby_shops IS NOT NULL AND (CASE WHEN lower(trim(nearby_shops)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_shops)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (nearby_supermarket IS NOT NULL AND (CASE WHEN lower(trim(nearby_supermarket)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(nearby_supermarket)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL) OR (near_metro_mentioned IS NOT NULL AND (CASE WHEN lower(trim(near_metro_mentioned)) IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true WHEN lower(trim(near_metro_mentioned)) IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END) IS NULL)) AS bad_rows,
           count(*) FILTER (WHERE listing_id IS NULL) AS null_ids,
           count(*) FILTER (WHERE price_usd IS NULL) AS null_prices
    FROM feed_rows
    GROUP BY file_id
), repeats AS (
    SELECT file_id, count(*) AS repeated_ids
    FROM (SELECT file_id, listing_id FROM feed_rows WHERE listing_id IS NOT NULL
          GROUP BY file_id, listing_id HAVING count(*) > 1)
    GROUP BY file_id
), reasons AS (
    SELECT f.file_id,
           CASE WHEN f.header IS DISTINCT FROM 'listing_id,price_usd,price_per_sqr,listing_type,commission,negotiable,published_date,date_scraped,url,description,housing_type,rooms,total_area_m2,floor,total_floors,building_type,layout,build_year,age,ceiling_height,bathroom,furnished,renovation,seller_type,region,district,amenity_air_conditioning,amenity_balcony,amenity_cable_tv,amenity_internet,amenity_kitchen,amenity_refrigerator,amenity_tv,amenity_telephone,amenity_washing_machine,nearby_bus_stop,nearby_cafe,nearby_clinic,nearby_entertainment,nearby_green_area,nearby_hospital,nearby_kindergarten,nearby_park,nearby_parking,nearby_playground,nearby_restaurant,nearby_school,nearby_shops,nearby_supermarket,near_metro_mentioned' THEN 'header'
                WHEN coalesce(p.bad_rows, 0) > 0 THEN 'bad_value'
                WHEN coalesce(p.null_ids, 0) > 0 THEN 'missing_id'
                WHEN coalesce(p.null_prices, 0) > 0 THEN 'missing_price'
                WHEN coalesce(r.repeated_ids, 0) > 0 THEN 'repeated_id'
           END AS reason
    FROM feed_files f
    LEFT JOIN per_file p ON p.file_id = f.file_id
    LEFT JOIN repeats r ON r.file_id = f.file_id
)
SELECT file_id, reason IS NULL AS accepted, reason FROM reasons
