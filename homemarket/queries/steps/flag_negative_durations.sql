SELECT
    row_id,
    negative_timeline_flag AS listing_to_contract_days_invalid,
    purchase_after_close_flag AS contract_to_close_days_invalid
FROM {flagged_records}
WHERE dataset = 'sold'
