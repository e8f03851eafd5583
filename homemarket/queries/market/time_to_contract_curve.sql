WITH kept AS (
    SELECT county_or_parish, floor(days_on_market)::BIGINT AS duration_days, purchase_contract_date
    FROM {latest_listings}
    WHERE county_or_parish IS NOT NULL AND days_on_market >= 0
),
steps AS (
    SELECT
        county_or_parish,
        duration_days,
        (SELECT count(*) FROM kept k WHERE k.county_or_parish = s.county_or_parish
            AND k.duration_days >= s.duration_days) AS at_risk,
        count(*) AS contracts
    FROM kept s
    WHERE purchase_contract_date IS NOT NULL
    GROUP BY county_or_parish, duration_days
)
SELECT *, product(1 - contracts / at_risk) OVER (PARTITION BY county_or_parish ORDER BY duration_days) AS unsold_share
FROM steps
