WITH offices AS (
    SELECT
        county_or_parish,
        year(close_date)::INT AS close_year,
        list_office_name,
        count(*) AS closed_sales,
        sum(close_price) AS volume,
        count(*) FILTER (buyer_office_name = list_office_name) AS in_house_sales,
        sum(close_price) / sum(sum(close_price)) OVER (PARTITION BY county_or_parish, close_year) AS volume_share
    FROM {typed_sales}
    WHERE close_price > 0 AND close_date IS NOT NULL AND county_or_parish IS NOT NULL AND list_office_name IS NOT NULL
    GROUP BY county_or_parish, close_year, list_office_name
)
SELECT
    county_or_parish,
    close_year,
    row_number() OVER (market ORDER BY volume DESC, list_office_name) AS office_rank,
    list_office_name, closed_sales, volume, in_house_sales, volume_share,
    sum(volume_share * volume_share) OVER market AS market_concentration
FROM offices
WINDOW market AS (PARTITION BY county_or_parish, close_year)
QUALIFY office_rank <= 10
