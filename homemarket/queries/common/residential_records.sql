SELECT * FROM {all_records} WHERE property_type = 'Residential'
