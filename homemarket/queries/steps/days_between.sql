SELECT row_id, floor((epoch(close_date) - epoch(listing_contract_date)) / 86400)::BIGINT AS listing_to_close_days
FROM {typed_sales}
