SELECT county_or_parish, date_trunc('week', close_date)::DATE - back AS window_start, count(*) AS closed_sales,
    sum(close_price) AS volume
FROM (SELECT *, unnest([0, 7, 14, 21]) AS back FROM {typed_sales})
WHERE county_or_parish IS NOT NULL AND close_price > 0
    AND exported_at BETWEEN close_date AND close_date + INTERVAL 90 DAY
GROUP BY ALL
