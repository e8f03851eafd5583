SELECT
    city, county_or_parish, postal_code, property_sub_type, yr_mo,
    round_even(avg(close_price / original_list_price) FILTER (original_list_price > 0) * 1e4, 0) / 1e4
        AS avg_close_to_original_list_ratio
FROM {placed}
WHERE dataset = 'sold' AND (close_price IS NULL OR close_price > 0)
GROUP BY ALL
