SELECT row_id, listing_after_close_flag, purchase_after_close_flag, negative_timeline_flag
FROM {flagged_records}
WHERE dataset = 'sold'
