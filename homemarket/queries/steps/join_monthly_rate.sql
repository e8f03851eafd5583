SELECT row_id, close_date, year_month, rate_30yr_fixed FROM {records_with_rates} WHERE dataset = 'sold'
