WITH screened AS {sales_with_districts}
SELECT
    unnest(['close_price', 'living_area', 'days_on_market']) AS field,
    count(*) AS rows_before,
    count(*) FILTER (NOT flag_any_outlier) AS rows_after,
    count(*) FILTER (flag_any_outlier) AS rows_removed,
    100 * rows_removed / nullif(rows_before, 0) AS pct_removed,
    unnest([median(close_price), median(living_area), median(days_on_market)]) AS median_before,
    unnest([
        median(close_price) FILTER (NOT flag_any_outlier),
        median(living_area) FILTER (NOT flag_any_outlier),
        median(days_on_market) FILTER (NOT flag_any_outlier)
    ]) AS median_after
FROM {outliers}
