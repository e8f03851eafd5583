SELECT
    *,
    flag_invalid_close_price OR flag_outlier_close_price OR flag_outlier_living_area OR flag_outlier_days_on_market
        AS flag_any_outlier
FROM {outlier_flags}
