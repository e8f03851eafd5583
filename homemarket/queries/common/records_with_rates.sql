SELECT *
FROM (
    SELECT *, date_trunc('month', if(dataset = 'sold', close_date, listing_contract_date))::DATE AS year_month
    FROM {typed_records}
)
LEFT JOIN {monthly_rates} USING (year_month)
