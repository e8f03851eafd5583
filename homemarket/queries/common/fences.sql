-- The outlier fences of the enclosing statement's `screened`.
SELECT *, q3 - q1 AS iqr, q1 - 1.5::DOUBLE * (q3 - q1) AS lower_fence, q3 + 1.5::DOUBLE * (q3 - q1) AS upper_fence
FROM (
    SELECT 'close_price' AS field, quantile_cont(close_price, 0.25) AS q1, quantile_cont(close_price, 0.75) AS q3
        FROM screened
    UNION ALL
    SELECT 'living_area', quantile_cont(living_area, 0.25), quantile_cont(living_area, 0.75) FROM screened
    UNION ALL
    SELECT 'days_on_market', quantile_cont(days_on_market, 0.25), quantile_cont(days_on_market, 0.75) FROM screened
)
