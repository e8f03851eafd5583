WITH segmented AS (SELECT *, property_type AS first_key, property_sub_type AS second_key FROM {sales_with_districts})
SELECT * RENAME (first_key AS property_type, second_key AS property_sub_type) FROM {segments}
