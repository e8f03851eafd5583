SELECT
    file_name,
    district_id AS feature_index,
    district_name,
    coalesce(len(polygons), 0) AS polygon_count,
    coalesce(len(flatten(polygons)), 0) AS ring_count,
    coalesce(len(vertices), 0) AS vertex_count,
    list_min([v[1] FOR v IN vertices]) AS min_longitude,
    list_min([v[2] FOR v IN vertices]) AS min_latitude,
    list_max([v[1] FOR v IN vertices]) AS max_longitude,
    list_max([v[2] FOR v IN vertices]) AS max_latitude
FROM (SELECT *, flatten(flatten(polygons)) AS vertices FROM {filed_areas})
