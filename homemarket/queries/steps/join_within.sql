SELECT row_id, district_id, school_district
FROM {sales_with_districts}
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
