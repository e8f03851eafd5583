SELECT county_or_parish, city, postal_code, row_id, close_price FROM {typed_sales} ORDER BY ALL
