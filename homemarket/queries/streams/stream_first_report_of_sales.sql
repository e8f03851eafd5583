SELECT row_id, listing_key, exported_at, close_date, close_price
FROM {typed_sales}
QUALIFY listing_key IS NULL OR row_number() OVER (PARTITION BY listing_key ORDER BY exported_at, row_id) = 1
