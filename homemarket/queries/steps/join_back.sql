SELECT row_id, city, close_price, district_id, school_district FROM {sales_with_districts}
