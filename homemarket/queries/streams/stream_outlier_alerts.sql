WITH screened AS (SELECT * FROM {typed_sales} WHERE exported_at < '2025-01-01'),
arriving AS (
    FROM {typed_sales} UNPIVOT (field_value FOR field IN (close_price, living_area, days_on_market))
    WHERE exported_at >= '2025-01-01'
)
SELECT
    row_id, field, field_value, lower_fence, upper_fence,
    CASE
        WHEN field = 'close_price' AND field_value <= 0 THEN 'invalid'
        WHEN field_value < lower_fence THEN 'low'
        WHEN field_value > upper_fence THEN 'high'
    END AS reason
FROM arriving JOIN {fences} USING (field)
WHERE reason IS NOT NULL
