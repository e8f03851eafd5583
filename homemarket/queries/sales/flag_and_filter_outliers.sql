WITH screened AS {sales_with_districts}
SELECT row_id, district_id, COLUMNS('^flag_') FROM {outliers}
