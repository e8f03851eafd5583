SELECT row_id, missing_coord_flag, zero_coord_flag, positive_lng_flag, out_of_ca_bounds_flag
FROM {flagged_records}
WHERE dataset = 'sold'
