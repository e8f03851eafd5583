WITH screened AS {sales_with_districts},
field_values AS (FROM screened UNPIVOT (value FOR name IN (close_price, living_area, days_on_market)))
SELECT
    *,
    (SELECT count(*) FROM field_values WHERE name = field AND value NOT BETWEEN lower_fence AND upper_fence)
        AS flagged_rows
FROM {fences}
