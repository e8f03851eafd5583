SELECT
    dataset,
    file_month,
    file_name,
    count(*) AS row_count,
    count(DISTINCT listing_key) AS listing_keys,
    count(*) - count(latitude) AS rows_without_latitude
FROM {combined_exports}
WHERE file_month BETWEEN '202401' AND '202606'
GROUP BY ALL
