WITH cells AS (
    SELECT
        dataset,
        COLUMNS(* EXCLUDE dataset) IS NULL
            OR (typeof(COLUMNS(* EXCLUDE dataset)) = 'DOUBLE'
                AND NOT isfinite(try_cast(COLUMNS(* EXCLUDE dataset) AS DOUBLE)))
    FROM {residential_records}
)
SELECT
    dataset,
    column_name,
    count(*) FILTER (is_missing) AS missing_count,
    round_even(missing_count / count(*) * 100 * 100, 0) / 100 AS missing_pct,
    missing_pct > 90 AS high_missing,
    row_number() OVER (PARTITION BY dataset ORDER BY missing_pct DESC, column_name) AS missing_rank
FROM (UNPIVOT cells ON COLUMNS(* EXCLUDE dataset) INTO NAME column_name VALUE is_missing)
GROUP BY dataset, column_name
HAVING missing_count > 0
