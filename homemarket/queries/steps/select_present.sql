SELECT
    row_id, close_price, list_price, original_list_price, living_area, lot_size_acres,
    bedrooms_total, bathrooms_total_integer, days_on_market, year_built
FROM {typed_sales}
