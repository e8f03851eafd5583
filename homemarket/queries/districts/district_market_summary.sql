SELECT
    district_id,
    district_name,
    district_type,
    count(row_id) AS closed_sales,
    median(close_price) AS median_close_price,
    median(close_price / living_area) FILTER (living_area > 0) AS median_price_per_sq_ft,
    avg(days_on_market) FILTER (days_on_market >= 0) AS avg_days_on_market
FROM school_districts LEFT JOIN (FROM {sales_with_districts} WHERE close_price > 0) USING (district_id)
GROUP BY ALL
