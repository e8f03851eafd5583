SELECT 'listing' AS dataset, * FROM mls_listings
UNION ALL
SELECT 'sold' AS dataset, * FROM mls_sold
