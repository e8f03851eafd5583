SELECT
    county_or_parish,
    floor(close_price / 100000)::BIGINT * 100000 AS band_start,
    count(*) AS closed_sales,
    sum(count(*)) OVER (PARTITION BY county_or_parish ORDER BY band_start)
        / sum(count(*)) OVER (PARTITION BY county_or_parish)
        AS cumulative_share,
    median(days_on_market) FILTER (days_on_market >= 0) AS median_days_on_market
FROM {typed_sales}
WHERE close_price > 0 AND county_or_parish IS NOT NULL
GROUP BY county_or_parish, band_start
