SELECT row_id, invalid_price_flag, invalid_area_flag, invalid_dom_flag, invalid_beds_baths_flag
FROM {flagged_records}
WHERE dataset = 'sold'
