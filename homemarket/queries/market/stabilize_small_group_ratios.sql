WITH ratios AS (
    SELECT
        city, county_or_parish, postal_code, property_sub_type, coalesce(strftime(close_date, '%Y-%m'), 'NaT') AS yr_mo,
        close_price / original_list_price AS ratio
    FROM {typed_sales}
    WHERE close_price > 0 AND original_list_price > 0
        AND (city || county_or_parish || postal_code || property_sub_type) IS NOT NULL
),
quartiles AS (SELECT quantile_cont(ratio, 0.25) AS q1, quantile_cont(ratio, 0.75) AS q3 FROM ratios),
judged AS (
    SELECT *, if(ratio BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1), ratio, NULL) AS typical
    FROM ratios, quartiles
),
counties AS (SELECT county_or_parish, yr_mo, avg(typical) AS county_ratio FROM judged GROUP BY ALL)
SELECT
    city, county_or_parish, postal_code, property_sub_type, yr_mo, county_ratio,
    count(*) AS ratio_count, avg(ratio) AS raw_ratio, count(typical) AS typical_count,
    (coalesce(sum(typical), 0) + 5 * county_ratio) / (count(typical) + 5) AS steady_ratio
FROM judged JOIN counties USING (county_or_parish, yr_mo)
GROUP BY city, county_or_parish, postal_code, property_sub_type, yr_mo, county_ratio
