SELECT close_price, row_id FROM {typed_sales} WHERE close_price > 0 ORDER BY ALL LIMIT 10
