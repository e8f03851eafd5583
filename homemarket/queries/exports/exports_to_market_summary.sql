WITH untyped AS (SELECT * FROM {combined_exports} WHERE file_month BETWEEN '202401' AND '202606'),
market_records AS {typed}
SELECT * FROM {summarized}
