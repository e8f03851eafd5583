SELECT dataset, field, value
FROM (FROM {datasets} LEFT JOIN {typed_records} USING (dataset))
UNPIVOT INCLUDE NULLS (value FOR field IN (
    close_price, list_price, original_list_price, living_area, lot_size_acres,
    bedrooms_total, bathrooms_total_integer, days_on_market, year_built
))
