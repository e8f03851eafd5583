SELECT row_id, longitude AS x, latitude AS y FROM {typed_sales} WHERE x IS NOT NULL AND y IS NOT NULL
