SELECT
    *,
    coalesce(close_price <= 0, false) AS invalid_price_flag,
    coalesce(living_area <= 0, false) AS invalid_area_flag,
    coalesce(days_on_market < 0, false) AS invalid_dom_flag,
    coalesce(bedrooms_total < 0 OR bathrooms_total_integer < 0, false) AS invalid_beds_baths_flag,
    coalesce(listing_contract_date > close_date, false) AS listing_after_close_flag,
    coalesce(purchase_contract_date > close_date, false) AS purchase_after_close_flag,
    coalesce(listing_contract_date > purchase_contract_date, false) AS negative_timeline_flag,
    latitude IS NULL OR longitude IS NULL AS missing_coord_flag,
    coalesce(latitude = 0 OR longitude = 0, false) AS zero_coord_flag,
    coalesce(longitude > 0, false) AS positive_lng_flag,
    NOT in_bounds AS out_of_ca_bounds_flag,
    invalid_price_flag OR invalid_area_flag OR invalid_dom_flag OR invalid_beds_baths_flag AS invalid_value,
    listing_after_close_flag OR purchase_after_close_flag OR negative_timeline_flag AS date_disorder,
    NOT in_bounds AS bad_coordinates
FROM {typed_records}
