WITH screened AS {sales_with_districts}, sales AS {typed_sales}
SELECT 'listing' AS dataset, 'combined' AS stage, count(*) AS row_count FROM mls_listings
UNION ALL SELECT 'listing', 'residential', count(*) FROM {typed_listings}
UNION ALL SELECT 'sold', 'combined', count(*) FROM mls_sold
UNION ALL SELECT 'sold', 'residential', count(*) FROM sales
UNION ALL SELECT 'sold', 'price_valid', count(*) FROM sales WHERE close_price IS NULL OR close_price > 0
UNION ALL SELECT 'sold', 'dom_valid', count(*) FROM sales WHERE days_on_market IS NULL OR days_on_market >= 0
UNION ALL SELECT 'sold', 'with_districts', count(*) FROM screened
UNION ALL SELECT 'sold', 'without_outliers', count(*) FROM {outliers} WHERE NOT flag_any_outlier
