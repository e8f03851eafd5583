SELECT row_id, listing_contract_date, purchase_contract_date, close_date, contract_status_change_date FROM {typed_sales}
