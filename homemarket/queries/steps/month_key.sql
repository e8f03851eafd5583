SELECT row_id, date_trunc('month', close_date)::DATE AS year_month FROM {typed_sales}
