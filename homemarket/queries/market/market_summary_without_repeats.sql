WITH market_records AS (FROM {latest_records} UNION ALL FROM {typed_records} WHERE listing_key IS NULL)
SELECT * FROM {summarized}
