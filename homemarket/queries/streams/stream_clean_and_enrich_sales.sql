SELECT row_id, invalid_value, date_disorder, bad_coordinates, yr_mo, price_per_sq_ft, rate_30yr_fixed, school_district
FROM (SELECT row_id, yr_mo, price_per_sq_ft, min(school_district) AS school_district
    FROM {sales_with_districts} GROUP BY ALL)
JOIN {flagged_records} USING (row_id)
LEFT JOIN {monthly_rates} ON strftime(year_month, '%Y-%m') = yr_mo
WHERE dataset = 'sold'
