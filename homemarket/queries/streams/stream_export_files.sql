SELECT dataset, file_name, listing_key, city, close_price, latitude FROM {combined_exports}
