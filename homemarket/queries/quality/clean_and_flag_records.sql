SELECT
    dataset, row_id, listing_contract_date, purchase_contract_date, close_date, contract_status_change_date,
    bedrooms_total, bathrooms_total_integer,
    coalesce(waterfront_yn, 'N') AS waterfront_yn,
    coalesce(basement_yn, 'N') AS basement_yn,
    coalesce(below_grade_finished_area, 0) AS below_grade_finished_area,
    COLUMNS('_flag$')
FROM {flagged_records}
