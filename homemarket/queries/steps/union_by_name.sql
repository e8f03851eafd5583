SELECT listing_key, exported_at, list_price FROM {typed_listings}
UNION ALL BY NAME
SELECT close_price, exported_at, listing_key FROM {typed_sales}
