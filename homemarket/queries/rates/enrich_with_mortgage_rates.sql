SELECT dataset, row_id, year_month, rate_30yr_fixed FROM {records_with_rates}
