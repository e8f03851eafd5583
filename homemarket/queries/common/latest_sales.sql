SELECT * FROM {latest_records} WHERE dataset = 'sold'
