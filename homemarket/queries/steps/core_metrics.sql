SELECT
    row_id, price_ratio, price_per_sq_ft, yr_mo, price_ratio AS close_to_original_list_ratio,
    listing_to_contract_days, contract_to_close_days
FROM {sales_with_metrics}
