SELECT * FROM {typed_records} WHERE dataset = 'sold'
