SELECT
    listing_key, row_id, exported_at, mls_status, property_type,
    if(isfinite(list_price), list_price, NULL) AS list_price,
    if(isfinite(close_price), close_price, NULL) AS close_price,
    min(exported_at) OVER (PARTITION BY listing_key) AS first_exported_at
FROM mls_listings
WHERE listing_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY exported_at DESC, row_id DESC) = 1
