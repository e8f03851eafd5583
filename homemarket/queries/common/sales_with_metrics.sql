SELECT
    *,
    close_price / nullif(original_list_price, 0) AS price_ratio,
    close_price / nullif(living_area, 0) AS price_per_sq_ft,
    coalesce(strftime(close_date, '%Y-%m'), 'NaT') AS yr_mo,
    floor((epoch(purchase_contract_date) - epoch(listing_contract_date)) / 86400)::BIGINT AS listing_to_contract_days,
    floor((epoch(close_date) - epoch(purchase_contract_date)) / 86400)::BIGINT AS contract_to_close_days
FROM {typed_sales}
