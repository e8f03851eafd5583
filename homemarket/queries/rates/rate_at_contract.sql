WITH weeks AS (SELECT * FROM mortgage_rates WHERE isfinite(rate_30yr_fixed)),
sale_days AS (
    SELECT row_id, unnest(['contract', 'close']) AS event, unnest([purchase_contract_date, close_date])::DATE AS day
    FROM {typed_sales}
)
SELECT
    row_id,
    arg_max(rate_30yr_fixed, observation_date) FILTER (event = 'contract') AS contract_rate,
    max(observation_date) FILTER (event = 'contract') AS contract_rate_date,
    arg_max(rate_30yr_fixed, observation_date) FILTER (event = 'close') AS close_rate,
    max(observation_date) FILTER (event = 'close') AS close_rate_date
FROM sale_days LEFT JOIN weeks ON observation_date BETWEEN day - 14 AND day
GROUP BY row_id
