SELECT row_id, round_even(lot_size_acres * 100, 0) / 100 AS lot_size_acres FROM {typed_sales}
