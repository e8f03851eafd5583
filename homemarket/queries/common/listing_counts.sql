SELECT city, county_or_parish, postal_code, property_sub_type, yr_mo, count(*) AS new_listings
FROM {placed}
WHERE dataset = 'listing'
GROUP BY ALL
