SELECT
    cells_per_degree,
    floor(longitude * cells_per_degree)::BIGINT AS cell_x,
    floor(latitude * cells_per_degree)::BIGINT AS cell_y,
    count(*) AS closed_sales,
    median(close_price) AS median_close_price,
    median(close_price / living_area) FILTER (living_area > 0) AS median_price_per_sq_ft
FROM (SELECT *, unnest([4, 16, 64]) AS cells_per_degree FROM {typed_sales})
WHERE close_price > 0 AND in_bounds
GROUP BY ALL
