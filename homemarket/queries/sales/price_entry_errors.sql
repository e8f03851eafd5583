WITH compared AS (
    SELECT
        row_id,
        field,
        entered_value,
        log10(entered_value / median(entered_value) OVER (PARTITION BY row_id)) AS digits
    FROM (SELECT * FROM {typed_sales} WHERE original_list_price > 0 AND list_price > 0 AND close_price > 0)
    UNPIVOT (entered_value FOR field IN (original_list_price, list_price, close_price))
)
SELECT row_id, field, entered_value, entered_value / 10 ** round(digits) AS likely_value
FROM compared
QUALIFY count(*) FILTER (abs(digits) <= 0.1) OVER (PARTITION BY row_id) = 2
    AND round(digits) <> 0
    AND abs(digits - round(digits)) <= 0.1
