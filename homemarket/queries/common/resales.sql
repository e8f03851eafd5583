WITH daily AS (
    SELECT *, close_date::DATE AS close_day
    FROM {latest_sales}
    WHERE close_price > 0 AND close_date IS NOT NULL AND home IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY home, close_day)
)
SELECT
    row_id,
    lag(row_id) OVER by_day AS previous_row_id,
    county_or_parish,
    close_day,
    lag(close_day) OVER by_day AS previous_close_day,
    close_day - lag(close_day) OVER by_day AS held_days,
    close_price / lag(close_price) OVER by_day AS resale_ratio
FROM daily
WINDOW by_day AS (PARTITION BY home ORDER BY close_day)
QUALIFY previous_row_id IS NOT NULL
