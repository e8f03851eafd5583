SELECT
    * EXCLUDE (dataset, in_bounds, home, property_type_1, close_date_1, living_area_1, days_on_market_1)
FROM {typed_sales}
