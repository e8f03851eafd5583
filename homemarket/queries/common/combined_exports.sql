SELECT * FROM {export_rows} WHERE is_chosen AND property_type = 'Residential'
