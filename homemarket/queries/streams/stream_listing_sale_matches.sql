SELECT
    l.row_id AS listing_row_id,
    s.row_id AS sold_row_id,
    listing_key,
    floor((epoch(s.exported_at) - epoch(l.exported_at)) / 86400)::BIGINT AS days_waited,
    if(s.close_price > 0 AND l.list_price > 0, s.close_price / l.list_price, NULL) AS close_to_asked_ratio
FROM {typed_listings} l JOIN {typed_sales} s USING (listing_key)
WHERE l.mls_status IN ('Active', 'Pending') AND s.exported_at BETWEEN l.exported_at AND l.exported_at + INTERVAL 180 DAY
