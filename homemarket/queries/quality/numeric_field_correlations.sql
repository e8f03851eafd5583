WITH fields AS (
    SELECT unnest([
        'close_price', 'list_price', 'original_list_price', 'living_area', 'lot_size_acres', 'bedrooms_total',
        'bathrooms_total_integer', 'days_on_market', 'year_built'
    ]) AS field
),
cells AS (
    SELECT dataset, row_id, field, value
    FROM {typed_records} UNPIVOT (value FOR field IN (
        close_price, list_price, original_list_price, living_area, lot_size_acres, bedrooms_total,
        bathrooms_total_integer, days_on_market, year_built
    ))
),
points AS (
    SELECT dataset, one.field AS field_a, other.field AS field_b, one.value AS a, other.value AS b
    FROM cells AS one JOIN cells AS other USING (dataset, row_id) WHERE one.field < other.field
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_a + count(*) OVER by_a) / 2 AS rank_a,
        (rank() OVER by_b + count(*) OVER by_b) / 2 AS rank_b
    FROM points
    WINDOW
        by_a AS (PARTITION BY dataset, field_a, field_b ORDER BY a),
        by_b AS (PARTITION BY dataset, field_a, field_b ORDER BY b)
),
pairs AS (
    SELECT dataset, one.field AS field_a, other.field AS field_b
    FROM {datasets}, fields AS one, fields AS other WHERE one.field < other.field
)
SELECT
    dataset, field_a, field_b, count(a) AS pair_count,
    if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS value_correlation,
    if(min(a) < max(a) AND min(b) < max(b), corr(rank_a, rank_b), NULL) AS rank_correlation
FROM pairs LEFT JOIN ranked USING (dataset, field_a, field_b)
GROUP BY ALL
