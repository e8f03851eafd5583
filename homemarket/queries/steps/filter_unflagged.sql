SELECT row_id, close_price FROM {typed_sales} WHERE close_price IS NULL OR close_price > 0
