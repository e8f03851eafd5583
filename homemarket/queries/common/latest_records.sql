SELECT * FROM {typed_records}
WHERE listing_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset, listing_key ORDER BY exported_at DESC, row_id DESC) = 1
