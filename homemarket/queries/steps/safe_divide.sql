SELECT row_id, price_ratio FROM {sales_with_metrics}
