SELECT *, row_number() OVER (ORDER BY year_month DESC) <= 10 AS is_recent FROM {monthly_rates}
