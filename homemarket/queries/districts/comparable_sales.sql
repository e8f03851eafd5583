WITH kept AS (
    SELECT row_id, property_sub_type, close_price, close_date::DATE AS day, latitude, longitude
    FROM {latest_sales}
    WHERE close_price > 0 AND in_bounds
),
pairs AS (
    SELECT
        sale.row_id,
        comp.row_id AS comp_row_id,
        comp.close_price AS comp_close_price,
        2 * 6371000 * asin(sqrt(
            sin(radians(comp.latitude - sale.latitude) / 2) ** 2
            + cos(radians(sale.latitude)) * cos(radians(comp.latitude))
                * sin(radians(comp.longitude - sale.longitude) / 2) ** 2
        )) AS distance_m,
        sale.day - comp.day AS days_before
    FROM kept sale JOIN kept comp USING (property_sub_type)
    WHERE abs(comp.latitude - sale.latitude) < 0.02 AND days_before BETWEEN 1 AND 180
)
SELECT
    row_id,
    row_number() OVER (PARTITION BY row_id ORDER BY round(distance_m, 3), comp_row_id) AS comp_rank,
    comp_row_id, comp_close_price, distance_m, days_before
FROM pairs
WHERE distance_m <= 2000
QUALIFY comp_rank <= 5
