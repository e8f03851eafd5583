SELECT
    county_or_parish,
    city,
    strftime(close_date, '%Y-%m') AS yr_mo,
    count(*) AS closed_sales,
    rate_30yr_fixed,
    median(if(r = 0, 0.8 * close_price / 360, 0.8 * close_price * r / (1 - pow(1 + r, -360)))) AS median_payment
FROM (SELECT *, rate_30yr_fixed / 1200 AS r FROM {records_with_rates})
WHERE dataset = 'sold' AND close_price > 0 AND close_date IS NOT NULL AND county_or_parish IS NOT NULL
    AND city IS NOT NULL
GROUP BY ALL
