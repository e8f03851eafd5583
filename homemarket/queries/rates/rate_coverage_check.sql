SELECT *, sum(null_rates) OVER () = 0 AS passed
FROM (
    SELECT
        dataset,
        count(row_id) AS row_count,
        min(year_month) AS first_month,
        max(year_month) AS last_month,
        count(row_id) - count(rate_30yr_fixed) AS null_rates,
        count(row_id) - count(year_month) AS undated_rows
    FROM {datasets} LEFT JOIN {records_with_rates} USING (dataset)
    GROUP BY dataset
)
