WITH kept AS (
    SELECT home, listing_key, mls_status, listing_contract_date::DATE AS start, floor(days_on_market)::BIGINT AS days
    FROM {latest_listings}
    WHERE home IS NOT NULL AND listing_contract_date IS NOT NULL AND days_on_market >= 0
),
marked AS (
    SELECT *, lag(mls_status) OVER in_order = 'Closed'
        OR start - lag(start) OVER in_order - lag(days) OVER in_order > 30 AS breaks
    FROM kept
    WINDOW in_order AS (PARTITION BY home ORDER BY start, listing_key)
)
SELECT
    first(listing_key ORDER BY start, listing_key) AS first_listing_key,
    last(listing_key ORDER BY start, listing_key) AS last_listing_key,
    min(start) AS start_day,
    last(mls_status ORDER BY start, listing_key) AS last_status,
    count(*) AS listing_count,
    sum(days)::BIGINT AS cumulative_days
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY home ORDER BY start, listing_key) AS spell FROM marked)
GROUP BY home, spell
