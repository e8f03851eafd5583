-- The enclosing statement's `screened`, with outlier flags.
WITH limits AS {fences}
SELECT
    *,
    coalesce(close_price <= 0, false) AS flag_invalid_close_price,
    EXISTS (FROM limits WHERE field = 'close_price' AND close_price NOT BETWEEN lower_fence AND upper_fence)
        AS flag_outlier_close_price,
    EXISTS (FROM limits WHERE field = 'living_area' AND living_area NOT BETWEEN lower_fence AND upper_fence)
        AS flag_outlier_living_area,
    EXISTS (FROM limits WHERE field = 'days_on_market' AND days_on_market NOT BETWEEN lower_fence AND upper_fence)
        AS flag_outlier_days_on_market
FROM screened
