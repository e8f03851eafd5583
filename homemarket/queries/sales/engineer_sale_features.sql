SELECT
    row_id, district_id, school_district, price_ratio, price_per_sq_ft, yr_mo,
    price_ratio AS close_to_original_list_ratio,
    listing_to_contract_days, contract_to_close_days,
    coalesce(listing_to_contract_days < 0, false) AS listing_to_contract_days_invalid,
    coalesce(contract_to_close_days < 0, false) AS contract_to_close_days_invalid
FROM {sales_with_districts}
