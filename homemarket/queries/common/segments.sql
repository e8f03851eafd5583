-- The metrics of the enclosing statement's `segmented`, per `first_key` and `second_key`.
SELECT
    first_key,
    second_key,
    count(price_ratio) AS price_ratio_count,
    avg(price_ratio) AS price_ratio_mean,
    median(price_ratio) AS price_ratio_median,
    count(price_per_sq_ft) AS price_per_sq_ft_count,
    avg(price_per_sq_ft) AS price_per_sq_ft_mean,
    median(price_per_sq_ft) AS price_per_sq_ft_median,
    count(days_on_market) AS days_on_market_count,
    avg(days_on_market) AS days_on_market_mean,
    median(days_on_market) AS days_on_market_median,
    count(listing_to_contract_days) AS listing_to_contract_days_count,
    avg(listing_to_contract_days) AS listing_to_contract_days_mean,
    median(listing_to_contract_days) AS listing_to_contract_days_median,
    count(contract_to_close_days) AS contract_to_close_days_count,
    avg(contract_to_close_days) AS contract_to_close_days_mean,
    median(contract_to_close_days) AS contract_to_close_days_median
FROM segmented
WHERE first_key IS NOT NULL AND second_key IS NOT NULL
GROUP BY ALL
