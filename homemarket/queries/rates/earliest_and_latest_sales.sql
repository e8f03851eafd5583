SELECT side, place, row_id, close_date, close_price, rate_30yr_fixed
FROM (
    SELECT
        *,
        row_number() OVER (ORDER BY close_date, row_id) AS "first",
        row_number() OVER (ORDER BY close_date DESC, row_id DESC) AS "last"
    FROM {records_with_rates}
    WHERE dataset = 'sold' AND close_date IS NOT NULL
) UNPIVOT (place FOR side IN ("first", "last"))
WHERE place <= 10
