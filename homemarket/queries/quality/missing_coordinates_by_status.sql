SELECT
    dataset,
    mls_status,
    count(*) AS row_count,
    count(*) - count(latitude + longitude) AS missing_rows,
    missing_rows / row_count AS missing_share,
    count(latitude + longitude) FILTER (NOT in_bounds) AS misplaced_rows
FROM {typed_records}
GROUP BY dataset, mls_status
