WITH untyped AS (SELECT * FROM {combined_exports} WHERE file_month BETWEEN '202401' AND '202604'),
dated AS (
    SELECT *, date_trunc('month', if(dataset = 'sold', close_date, listing_contract_date))::DATE AS year_month
        FROM {typed}
)
SELECT dataset, file_name, listing_key, city, year_month, rate_30yr_fixed
FROM dated LEFT JOIN {monthly_rates} USING (year_month)
