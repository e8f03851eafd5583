SELECT
    district_id,
    district_name,
    CASE geometry ->> 'type'
        WHEN 'Polygon' THEN [try_cast(geometry -> 'coordinates' AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN try_cast(geometry -> 'coordinates' AS DOUBLE[][][][])
    END AS polygons
FROM (SELECT *, try_cast(geometry_json AS JSON) AS geometry FROM school_districts)
