SELECT
    row_id, exported_at, listing_key, mls_status, property_type, property_sub_type,
    unparsed_address, city, county_or_parish, postal_code, mls_area_major, list_office_name, buyer_office_name,
    listing_contract_date, purchase_contract_date, close_date, contract_status_change_date,
    original_list_price, list_price, close_price, living_area, lot_size_acres, year_built, days_on_market,
    bedrooms_total, bathrooms_total_integer, latitude, longitude,
    waterfront_yn, basement_yn, below_grade_finished_area, public_remarks
FROM {typed_sales}
