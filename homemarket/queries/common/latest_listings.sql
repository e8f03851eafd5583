SELECT * FROM {latest_records} WHERE dataset = 'listing'
