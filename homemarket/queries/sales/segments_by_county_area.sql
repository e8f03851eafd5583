WITH segmented AS (SELECT *, county_or_parish AS first_key, mls_area_major AS second_key FROM {sales_with_districts})
SELECT * RENAME (first_key AS county_or_parish, second_key AS mls_area_major) FROM {segments}
