WITH events AS (
    SELECT *, coalesce(strftime(if(dataset = 'sold', close_date, listing_contract_date), '%Y-%m'), 'NaT') AS yr_mo
    FROM {typed_records}
    WHERE dataset = 'listing' OR close_price > 0
)
SELECT
    ['postal_code', 'city', 'county', 'market'][1 + bit_count(grouping(county_or_parish, city, postal_code))]
        AS geo_level,
    county_or_parish, city, postal_code, yr_mo,
    count(*) FILTER (dataset = 'listing') AS new_listings,
    count(*) FILTER (dataset = 'sold') AS closed_sales,
    median(close_price) FILTER (dataset = 'sold') AS median_close_price,
    avg(days_on_market) FILTER (dataset = 'sold' AND days_on_market >= 0) AS avg_days_on_market
FROM events
GROUP BY yr_mo, ROLLUP (county_or_parish, city, postal_code)
HAVING (county_or_parish IS NULL) = (grouping(county_or_parish) = 1)
    AND (city IS NULL) = (grouping(city) = 1)
    AND (postal_code IS NULL) = (grouping(postal_code) = 1)
