-- The dashboard summary of the enclosing statement's typed `market_records`.
SELECT * REPLACE (coalesce(new_listings, 0) AS new_listings, coalesce(closed_sales, 0) AS closed_sales)
FROM {measures_side_by_side}
