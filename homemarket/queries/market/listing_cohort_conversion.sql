WITH followed AS (
    SELECT
        listing.county_or_parish,
        strftime(listing.listing_contract_date, '%Y-%m') AS cohort_month,
        sale.row_id AS sale_id,
        sale.close_date::DATE - listing.listing_contract_date::DATE AS duration
    FROM {latest_listings} listing LEFT JOIN {latest_sales} sale USING (listing_key)
)
SELECT
    county_or_parish,
    cohort_month,
    count(*) AS listing_count,
    count(sale_id) AS sold_count,
    count(sale_id) / count(*) AS sold_share,
    count(*) FILTER (duration BETWEEN 0 AND 90) AS sold_in_90_days,
    median(duration) FILTER (duration >= 0) AS median_days_to_close
FROM followed
WHERE county_or_parish IS NOT NULL AND cohort_month IS NOT NULL
GROUP BY ALL
