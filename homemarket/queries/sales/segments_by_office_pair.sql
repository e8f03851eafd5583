WITH segmented AS (SELECT *, list_office_name AS first_key, buyer_office_name AS second_key FROM {sales_with_districts})
SELECT * RENAME (first_key AS list_office_name, second_key AS buyer_office_name) FROM {segments}
