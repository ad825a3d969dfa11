-- Per landed file: header check, rows received, distinct lines, declared count check.
WITH per_file AS (
    SELECT file_id, count(*) AS rows_received, count(DISTINCT line_no) AS distinct_lines
    FROM feed_rows GROUP BY file_id
)
SELECT f.file_id, f.file_name,
       coalesce(f.header = 'listing_id,price_usd,price_per_sqr,listing_type,commission,negotiable,published_date,date_scraped,url,description,housing_type,rooms,total_area_m2,floor,total_floors,building_type,layout,build_year,age,ceiling_height,bathroom,furnished,renovation,seller_type,region,district,amenity_air_conditioning,amenity_balcony,amenity_cable_tv,amenity_internet,amenity_kitchen,amenity_refrigerator,amenity_tv,amenity_telephone,amenity_washing_machine,nearby_bus_stop,nearby_cafe,nearby_clinic,nearby_entertainment,nearby_green_area,nearby_hospital,nearby_kindergarten,nearby_park,nearby_parking,nearby_playground,nearby_restaurant,nearby_school,nearby_shops,nearby_supermarket,near_metro_mentioned', false) AS header_ok,
       coalesce(p.rows_received, 0) AS rows_received,
       coalesce(p.distinct_lines, 0) AS distinct_lines,
       f.declared_rows = coalesce(p.distinct_lines, 0) AS count_ok
FROM feed_files f LEFT JOIN per_file p ON p.file_id = f.file_id
