SELECT row_id, if(original_list_price > 0, close_price / original_list_price, NULL) AS price_ratio FROM {typed_sales}
