SELECT row_id, yr_mo FROM {sales_with_metrics}
