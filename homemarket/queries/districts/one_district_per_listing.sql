WITH points AS {typed_listings}, areas AS {current_areas}
SELECT row_id, district_id, school_district, count(district_id) OVER (PARTITION BY row_id) AS district_count
FROM points LEFT JOIN {containment} USING (longitude, latitude)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY school_district NULLS LAST, district_id) = 1
