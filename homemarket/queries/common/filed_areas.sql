WITH collections AS (
    SELECT file_name, try_cast(geojson AS JSON) AS document,
        coalesce(document ->> '$.crs.properties.name', 'CRS84') AS crs
    FROM boundary_files
),
features AS (
    SELECT file_name, crs, unnest(list) AS feature, generate_subscripts(list, 1) - 1 AS district_id
    FROM (SELECT *, (document -> 'features')::JSON[] AS list FROM collections)
    WHERE (document ->> 'type') = 'FeatureCollection' AND regexp_matches(crs, '(CRS84|:4326|:3857)$')
),
name_properties AS (
    SELECT
        file_name,
        first(name ORDER BY list_position(['DistrictName', 'DISTRICTNA', 'District', 'NAME'], name), district_id, place)
            AS name
    FROM (
        SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS place
        FROM (SELECT file_name, district_id, json_keys(feature -> 'properties') AS names FROM features)
    )
    GROUP BY file_name
),
as_filed AS (
    SELECT
        file_name, crs, district_id,
        (feature -> 'properties') ->> name AS district_name,
        CASE feature ->> '$.geometry.type'
            WHEN 'Polygon' THEN [(feature -> '$.geometry.coordinates')::DOUBLE[][][]]
            WHEN 'MultiPolygon' THEN (feature -> '$.geometry.coordinates')::DOUBLE[][][][]
        END AS polygons
    FROM features LEFT JOIN name_properties USING (file_name)
)
SELECT
    file_name, district_id, district_name,
    if(
        crs LIKE '%:3857',
        [[[[degrees(v[1] / 6378137), degrees(2 * atan(exp(v[2] / 6378137)) - pi() / 2)] FOR v IN r] FOR r IN p]
            FOR p IN polygons],
        polygons
    ) AS polygons
FROM as_filed
