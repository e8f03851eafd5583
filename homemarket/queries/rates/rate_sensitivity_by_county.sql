WITH months AS (
    SELECT county_or_parish, date_trunc('month', close_date) AS month, count(*) AS sold, median(close_price) AS price
    FROM {typed_sales}
    WHERE close_price > 0 AND county_or_parish IS NOT NULL AND close_date >= '2024-01-01' AND close_date < '2026-07-01'
    GROUP BY ALL
),
calendar AS (
    SELECT *, unnest([0, 1, 2, 3]) AS lag_months
    FROM (
        SELECT county_or_parish, unnest(generate_series(DATE '2024-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))
            AS month
        FROM (SELECT DISTINCT county_or_parish FROM months)
    )
),
paired AS (
    SELECT
        county_or_parish,
        lag_months,
        rate_30yr_fixed AS rate,
        if(rate IS NULL, NULL, coalesce(sold, 0)) AS sales,
        if(rate IS NULL, NULL, price) AS median_price
    FROM calendar
    LEFT JOIN months USING (county_or_parish, month)
    LEFT JOIN {monthly_rates} ON year_month = month - to_months(lag_months)
)
SELECT
    county_or_parish,
    lag_months,
    count(rate) AS month_count,
    if(count(sales) >= 3 AND count(DISTINCT sales) > 1 AND count(DISTINCT rate) > 1, corr(sales, rate), NULL)
        AS sales_correlation,
    if(
        count(median_price) >= 3 AND count(DISTINCT median_price) > 1 AND count(DISTINCT rate) FILTER (sales > 0) > 1,
        corr(median_price, rate),
        NULL
    ) AS price_correlation
FROM paired
GROUP BY ALL
