SELECT
    date_trunc('month', observation_date)::DATE AS year_month,
    count(*) AS week_count,
    round_even(avg(rate_30yr_fixed) * 1e4, 0) / 1e4 AS rate_30yr_fixed
FROM mortgage_rates
WHERE isfinite(rate_30yr_fixed)
GROUP BY ALL
