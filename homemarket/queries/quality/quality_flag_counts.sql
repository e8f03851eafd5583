WITH totals AS (
    SELECT dataset, count(row_id) AS total_rows, coalesce(sum(COLUMNS('_flag$')::INT), 0)::BIGINT
    FROM {datasets} LEFT JOIN {flagged_records} USING (dataset)
    GROUP BY dataset
)
SELECT dataset, flag, flagged_rows, total_rows
FROM (UNPIVOT totals ON COLUMNS('_flag$') INTO NAME flag VALUE flagged_rows)
