WITH RECURSIVE placed AS (
    SELECT floor(128 * longitude)::BIGINT AS x, floor(128 * latitude)::BIGINT AS y, close_price
    FROM {typed_sales}
    WHERE close_price > 0 AND in_bounds
),
dense AS (SELECT x, y FROM placed GROUP BY x, y QUALIFY count(*) >= greatest(2, avg(count(*)) OVER ())),
touching AS (
    SELECT a.x, a.y, b.x AS next_x, b.y AS next_y
    FROM dense a JOIN dense b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
),
reached(x, y, origin) AS (
    SELECT x, y, [x, y] FROM dense
    UNION
    SELECT next_x, next_y, origin FROM reached JOIN touching USING (x, y) WHERE origin < [next_x, next_y]
),
anchors AS (SELECT x, y, min(origin) AS anchor FROM reached GROUP BY x, y)
SELECT
    anchor[1] AS anchor_x,
    anchor[2] AS anchor_y,
    count(DISTINCT [x, y]) AS cell_count,
    count(*) AS closed_sales,
    median(close_price) AS median_close_price
FROM placed JOIN anchors USING (x, y)
GROUP BY anchor
