-- Each position among the enclosing statement's `points` with the `areas` that strictly contain it, by casting a ray
-- over all edges.
WITH all_edges AS {edges},
boxes AS (
    SELECT district_id, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north FROM all_edges GROUP BY ALL
),
near AS MATERIALIZED (
    SELECT DISTINCT longitude AS x, latitude AS y, district_id
    FROM points JOIN boxes ON longitude BETWEEN west AND east AND latitude BETWEEN south AND north
),
by_ring AS (
    SELECT
        x, y, district_id, polygon, ring,
        count(*) FILTER ((y1 > y) <> (y2 > y) AND sign((x2 - x1) * (y - y1) - (y2 - y1)
            * (x - x1)) = sign(y2 - y1)) % 2 = 1 AS inside,
        bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
            AS on_border
    FROM near JOIN all_edges USING (district_id)
    WHERE y BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL
),
by_polygon AS (
    SELECT
        x, y, district_id, polygon,
        bool_or(inside AND ring = 1) AND NOT bool_or(inside AND ring > 1) AS inside,
        bool_or(on_border) AS on_border
    FROM by_ring GROUP BY ALL
)
SELECT x AS longitude, y AS latitude, district_id, district_name AS school_district
FROM by_polygon JOIN areas USING (district_id)
GROUP BY ALL
HAVING bool_or(inside) AND NOT bool_or(on_border)
