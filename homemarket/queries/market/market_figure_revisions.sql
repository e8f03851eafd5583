WITH reports AS {typed_sales},
exports AS (SELECT DISTINCT exported_at AS known_at FROM reports),
known AS (
    SELECT * FROM reports JOIN exports ON exported_at <= known_at
    QUALIFY listing_key IS NULL
        OR row_number() OVER (PARTITION BY known_at, listing_key ORDER BY exported_at DESC, row_id DESC) = 1
),
counted AS (
    SELECT
        county_or_parish, strftime(close_date, '%Y-%m') AS yr_mo, known_at,
        count(*) AS sales, round_even(quantile_cont(close_price, 0.5), 0) AS median_close_price
    FROM known WHERE close_price > 0 AND county_or_parish IS NOT NULL AND close_date IS NOT NULL
    GROUP BY ALL
),
changed AS (
    SELECT
        county_or_parish, yr_mo, known_at AS exported_at, median_close_price, coalesce(sales, 0) AS closed_sales,
        coalesce(sales, 0) - coalesce(lag(sales) OVER in_time, 0) AS sales_change
    FROM (SELECT DISTINCT county_or_parish, yr_mo FROM counted) CROSS JOIN exports
    LEFT JOIN counted USING (county_or_parish, yr_mo, known_at)
    WINDOW in_time AS (PARTITION BY county_or_parish, yr_mo ORDER BY known_at)
    QUALIFY sales_change <> 0 OR median_close_price IS DISTINCT FROM lag(median_close_price) OVER in_time
)
SELECT *, row_number() OVER (PARTITION BY county_or_parish, yr_mo ORDER BY exported_at) AS revision_no FROM changed
