WITH screened AS {typed_sales}
SELECT row_id, close_price, living_area, days_on_market, COLUMNS('^flag_outlier_') FROM {outliers}
