SELECT * FROM {typed_records} WHERE dataset = 'listing'
