SELECT *
FROM {listing_counts}
FULL JOIN {median_prices} USING (city, county_or_parish, postal_code, property_sub_type, yr_mo)
FULL JOIN {mean_days} USING (city, county_or_parish, postal_code, property_sub_type, yr_mo)
FULL JOIN {mean_ratios} USING (city, county_or_parish, postal_code, property_sub_type, yr_mo)
