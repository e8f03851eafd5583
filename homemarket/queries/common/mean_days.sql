SELECT
    city, county_or_parish, postal_code, property_sub_type, yr_mo,
    round_even(avg(days_on_market) * 10, 0) / 10 AS avg_days_on_market
FROM {placed}
WHERE dataset = 'sold' AND (days_on_market IS NULL OR days_on_market >= 0)
GROUP BY ALL
