SELECT
    dataset, file_name, listing_key, city, postal_code, list_office_name, listing_contract_date, close_date,
    list_price, close_price, latitude, longitude, basement_yn, public_remarks
FROM {combined_exports}
WHERE file_month BETWEEN '202401' AND '202604'
