WITH calendar AS (
    SELECT unnest(['listing', 'sold']) AS dataset, strftime(month, '%Y%m') AS file_month
    FROM generate_series(DATE '2024-01-01', DATE '2026-04-01', INTERVAL 1 MONTH) months(month)
),
chosen AS (SELECT * FROM {named_exports} WHERE is_chosen)
SELECT
    dataset,
    file_month,
    CASE WHEN is_replacement THEN 'filled' WHEN NOT is_replacement THEN 'plain' ELSE 'missing' END AS variant,
    file_name,
    len(header) AS column_count,
    (SELECT count(*) FROM export_records r WHERE r.file_name = chosen.file_name AND octet_length(record_bytes) > 0)
        AS record_count
FROM calendar LEFT JOIN chosen USING (dataset, file_month)
