SELECT row_id, latitude, longitude FROM {typed_listings} WHERE latitude IS NOT NULL AND longitude IS NOT NULL
