-- The enclosing statement's `market_records` that have all keys of the dashboard summary, with their month.
SELECT *, coalesce(strftime(if(dataset = 'sold', close_date, listing_contract_date), '%Y-%m'), 'NaT') AS yr_mo
FROM market_records
WHERE city IS NOT NULL AND county_or_parish IS NOT NULL AND postal_code IS NOT NULL AND property_sub_type IS NOT NULL
