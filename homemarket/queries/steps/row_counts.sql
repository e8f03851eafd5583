-- Cleaning drops 4 twins and 14 unneeded columns, and adds 11 flags.
SELECT 'combined' AS stage, count(*) AS row_count, 50::BIGINT AS column_count FROM mls_sold
UNION ALL SELECT 'residential', count(*), 50 FROM {typed_sales}
UNION ALL SELECT 'cleaned', count(*), 50 - 4 - 14 + 11 FROM {typed_sales}
