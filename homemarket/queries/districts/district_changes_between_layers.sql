WITH points AS {typed_sales},
areas AS (SELECT * FROM {filed_areas} WHERE file_name = 'districts_2023.geojson'),
before AS (SELECT row_id, school_district AS district_name FROM points JOIN {containment} USING (longitude, latitude)),
after AS (SELECT row_id, school_district AS district_name FROM {sales_with_districts})
SELECT *
FROM (
    SELECT *, 'gained' AS change_type FROM (FROM after EXCEPT FROM before)
    UNION ALL
    SELECT *, 'lost' FROM (FROM before EXCEPT FROM after)
)
WHERE district_name IS NOT NULL
