WITH cells AS (
    SELECT
        d.dataset,
        unnest([
            ('waterfront_yn', 'filled', t.waterfront_yn IS NULL),
            ('basement_yn', 'filled', t.basement_yn IS NULL),
            ('below_grade_finished_area', 'filled', t.below_grade_finished_area IS NULL),
            ('listing_contract_date', 'unreadable_date', r.listing_contract_date IS NOT NULL
                AND t.listing_contract_date IS NULL),
            ('purchase_contract_date', 'unreadable_date', r.purchase_contract_date IS NOT NULL
                AND t.purchase_contract_date IS NULL),
            ('close_date', 'unreadable_date', r.close_date IS NOT NULL AND t.close_date IS NULL),
            (
                'contract_status_change_date', 'unreadable_date',
                r.contract_status_change_date IS NOT NULL AND t.contract_status_change_date IS NULL
            ),
            ('bedrooms_total', 'unreadable_number', r.bedrooms_total IS NOT NULL AND t.bedrooms_total IS NULL),
            (
                'bathrooms_total_integer', 'unreadable_number',
                r.bathrooms_total_integer IS NOT NULL AND t.bathrooms_total_integer IS NULL
            )
        ]) AS cell,
        r.row_id
    FROM {datasets} d
    LEFT JOIN {residential_records} r ON r.dataset = d.dataset
    LEFT JOIN {typed_records} t ON t.dataset = r.dataset AND t.row_id = r.row_id
)
SELECT dataset, cell[1] AS column_name, cell[2] AS issue, count(row_id) FILTER (cell[3]) AS affected_rows
FROM cells
GROUP BY ALL
