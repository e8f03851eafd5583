SELECT row_id, listing_key, property_type, property_sub_type FROM mls_listings WHERE property_type = 'Residential'
