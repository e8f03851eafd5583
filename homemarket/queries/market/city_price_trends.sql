WITH kept AS (
    SELECT county_or_parish, city, date_trunc('month', close_date) AS month, close_price
    FROM {typed_sales}
    WHERE close_price > 0 AND close_date IS NOT NULL AND county_or_parish IS NOT NULL AND city IS NOT NULL
),
aged AS (
    SELECT county_or_parish, city, shown.month, close_price, date_diff('month', kept.month, shown.month) AS age
    FROM (SELECT DISTINCT county_or_parish, city, month FROM kept) shown JOIN kept USING (county_or_parish, city)
)
SELECT
    county_or_parish,
    city,
    strftime(month, '%Y-%m') AS yr_mo,
    count(*) FILTER (age = 0) AS closed_sales,
    median(close_price) FILTER (age = 0) AS median_close_price,
    median(close_price) FILTER (age BETWEEN 0 AND 2) AS trailing_median,
    median_close_price / median(close_price) FILTER (age = 1) - 1 AS mom_change,
    median_close_price / median(close_price) FILTER (age = 12) - 1 AS yoy_change
FROM aged
GROUP BY county_or_parish, city, month
