WITH unmatched AS (
    SELECT row_id, longitude AS x, latitude AS y FROM {sales_with_districts} WHERE in_bounds AND district_id IS NULL
),
areas AS {current_areas},
distances AS (
    SELECT
        row_id,
        district_id,
        least(1, greatest(0, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1))
            / nullif((x2 - x1) ** 2 + (y2 - y1) ** 2, 0))) AS along,
        round(sqrt((x1 + along * (x2 - x1) - x) ** 2 + (y1 + along * (y2 - y1) - y) ** 2), 9) AS distance_degrees
    FROM unmatched JOIN {edges} ON y BETWEEN least(y1, y2) - 0.06 AND greatest(y1, y2) + 0.06
),
nearest AS (
    SELECT * FROM distances
    WHERE distance_degrees <= 0.05
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance_degrees, district_id) = 1
)
SELECT row_id, district_id, district_name AS school_district, distance_degrees
FROM unmatched LEFT JOIN nearest USING (row_id) LEFT JOIN school_districts USING (district_id)
