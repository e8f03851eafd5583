SELECT
    row_id, original_list_price, list_price, close_price, living_area, lot_size_acres, year_built, days_on_market,
    bedrooms_total, bathrooms_total_integer, latitude, longitude, below_grade_finished_area
FROM {typed_sales}
