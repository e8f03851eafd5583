WITH per_sale AS (
    SELECT county_or_parish, count(*) AS closed_sales, median(close_price) AS median_per_sale
    FROM {typed_sales} WHERE close_price > 0 GROUP BY ALL
),
per_row AS (
    SELECT county_or_parish, count(*) AS joined_rows, median(close_price) AS median_per_row
    FROM {sales_with_districts} WHERE close_price > 0 GROUP BY ALL
)
SELECT
    county_or_parish, closed_sales, joined_rows, median_per_sale, median_per_row,
    median_per_row / median_per_sale - 1 AS median_bias
FROM per_sale JOIN per_row USING (county_or_parish)
