WITH counted AS (
    SELECT listing_key, exported_at, list_price
    FROM {typed_listings}
    WHERE listing_key IS NOT NULL AND list_price > 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY listing_key, exported_at)
)
SELECT
    listing_key, exported_at, previous_price, list_price,
    list_price - previous_price AS price_change,
    row_number() OVER (PARTITION BY listing_key ORDER BY exported_at) AS change_no
FROM (SELECT *, lag(list_price) OVER (PARTITION BY listing_key ORDER BY exported_at) AS previous_price FROM counted)
WHERE list_price <> previous_price
