WITH screened AS {typed_sales}
SELECT row_id, flag_invalid_close_price, flag_any_outlier FROM {outliers}
