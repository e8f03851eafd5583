SELECT dataset, field, value_count, round_even(COLUMNS('_value$|^p\d') * 100, 0) / 100
FROM (
    SELECT
        dataset,
        field,
        count(value) AS value_count,
        avg(value) AS mean_value,
        stddev_samp(value) AS std_value,
        min(value) AS min_value,
        quantile_cont(value, 0.25) AS p25,
        quantile_cont(value, 0.50) AS p50,
        quantile_cont(value, 0.75) AS p75,
        quantile_cont(value, 0.90) AS p90,
        quantile_cont(value, 0.95) AS p95,
        max(value) AS max_value
    FROM {profiled_values}
    GROUP BY ALL
)
