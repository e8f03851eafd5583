WITH by_month AS (
    SELECT *, last_day(unnest(generate_series(DATE '2024-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))) AS month_end
    FROM {latest_records}
    WHERE county_or_parish IS NOT NULL
)
SELECT
    county_or_parish,
    strftime(month_end, '%Y-%m') AS yr_mo,
    count(*) FILTER (
        dataset = 'listing'
        AND listing_contract_date::DATE <= month_end
        AND (mls_status = 'Active' OR coalesce(purchase_contract_date, contract_status_change_date)::DATE > month_end)
    ) AS active_listings,
    count(*) FILTER (dataset = 'sold' AND last_day(close_date) = month_end) AS closed_sales,
    active_listings / nullif(closed_sales, 0) AS months_of_supply
FROM by_month
GROUP BY county_or_parish, month_end
