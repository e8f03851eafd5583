WITH quartiled AS (
    SELECT
        row_id, metric, metric_value,
        quantile_cont(metric_value, 0.25) OVER market AS q1,
        quantile_cont(metric_value, 0.75) OVER market AS q3
    FROM {sales_with_metrics} UNPIVOT (metric_value FOR metric IN (close_price, price_ratio, price_per_sq_ft))
    WHERE county_or_parish IS NOT NULL AND property_sub_type IS NOT NULL
    WINDOW market AS (PARTITION BY county_or_parish, property_sub_type, metric)
)
SELECT row_id, metric, metric_value, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM quartiled
WHERE metric_value NOT BETWEEN lower_fence AND upper_fence
