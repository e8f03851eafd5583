WITH points AS {typed_sales},
areas AS MATERIALIZED (
    SELECT file_name, district_id AS feature_index, district_name, polygons, row_number() OVER () AS district_id
    FROM {filed_areas}
)
SELECT row_id, file_name, feature_index, district_name
FROM points LEFT JOIN {containment} USING (longitude, latitude) LEFT JOIN areas USING (district_id)
