SELECT city, count(*) AS closed_sales FROM {typed_sales} GROUP BY city ORDER BY closed_sales DESC, city NULLS FIRST
