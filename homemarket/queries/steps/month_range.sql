SELECT min(year_month) AS first_month, max(year_month) AS last_month FROM {records_with_rates} WHERE dataset = 'sold'
