SELECT
    county_or_parish,
    yr_mo,
    count(*) FILTER (close_price > list_price) AS above_list,
    count(*) FILTER (close_price = list_price) AS at_list,
    count(*) FILTER (close_price < list_price) AS below_list,
    above_list / count(*) AS above_share,
    below_list / count(*) AS below_share,
    median(close_price / list_price) AS median_close_to_list
FROM {sales_with_metrics}
WHERE close_price > 0 AND list_price > 0 AND county_or_parish IS NOT NULL
GROUP BY county_or_parish, yr_mo
