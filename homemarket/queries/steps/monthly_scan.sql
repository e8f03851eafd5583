SELECT file_name, listing_key, property_type, close_date, close_price
FROM {export_rows}
WHERE is_chosen AND dataset = 'sold'
