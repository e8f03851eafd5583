WITH matches AS (
    SELECT row_id, district_id, count(*) OVER (PARTITION BY district_id) AS sales FROM {sales_with_districts}
)
SELECT
    a.district_id AS district_id_a, b.district_id AS district_id_b, count(*) AS shared_sales, a.sales AS sales_a,
        b.sales AS sales_b
FROM matches a JOIN matches b ON a.row_id = b.row_id AND a.district_id < b.district_id
GROUP BY ALL
