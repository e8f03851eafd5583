WITH distinct_rows AS (
    SELECT dataset, strftime(exported_at, '%Y-%m') AS export_month, count(*) AS different
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM {residential_records})
    GROUP BY ALL
),
marked AS (
    SELECT
        *,
        strftime(exported_at, '%Y-%m') AS export_month,
        min(exported_at) OVER (PARTITION BY dataset, listing_key) AS first_exported_at
    FROM {flagged_records}
)
SELECT
    dataset,
    export_month,
    count(*) AS row_count,
    count(*) FILTER (invalid_value OR date_disorder OR bad_coordinates) AS flagged_rows,
    count(*) - any_value(different) AS repeated_rows,
    count(listing_key) FILTER (first_exported_at < exported_at) AS reexported_rows,
    count(*) FILTER (strftime(close_date, '%Y-%m') < export_month) AS late_rows
FROM marked JOIN distinct_rows USING (dataset, export_month)
GROUP BY ALL
