-- Every edge of the enclosing statement's `areas`.
WITH parts AS (
    SELECT district_id, unnest(polygons) AS rings, generate_subscripts(polygons, 1) AS polygon FROM areas
),
outlines AS (
    SELECT district_id, polygon, unnest(rings) AS vertices, generate_subscripts(rings, 1) AS ring FROM parts
)
SELECT district_id, polygon, ring, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (SELECT district_id, polygon, ring, unnest(vertices) AS a, unnest(vertices[2:] || vertices[:1]) AS b FROM outlines)
