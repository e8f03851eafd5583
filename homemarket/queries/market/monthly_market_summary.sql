WITH market_records AS {typed_records}
SELECT * FROM {summarized}
