SELECT
    listing_key,
    CASE
        WHEN l.row_id IS NULL THEN 'sale_without_listing'
        WHEN s.row_id IS NULL AND l.mls_status = 'Closed' THEN 'closed_without_sale'
        WHEN s.row_id IS NULL THEN NULL
        WHEN l.mls_status IS DISTINCT FROM 'Closed' THEN 'listing_not_closed'
        WHEN l.close_price IS DISTINCT FROM s.close_price THEN 'price_differs'
        WHEN l.close_date::DATE IS DISTINCT FROM s.close_date::DATE THEN 'date_differs'
    END AS issue,
    l.row_id AS listing_row_id,
    s.row_id AS sold_row_id,
    l.close_price AS listing_close_price,
    s.close_price AS sold_close_price
FROM {latest_listings} l FULL JOIN {latest_sales} s USING (listing_key)
WHERE issue IS NOT NULL
