SELECT
    city, county_or_parish, postal_code, property_sub_type, yr_mo,
    round_even(median(close_price), 0) AS median_close_price,
    count(close_price) AS closed_sales
FROM {placed}
WHERE dataset = 'sold' AND (close_price IS NULL OR close_price > 0)
GROUP BY ALL
