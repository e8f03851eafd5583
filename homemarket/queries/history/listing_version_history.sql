WITH kept AS (
    SELECT listing_key, exported_at, mls_status, list_price
    FROM {typed_listings}
    WHERE listing_key IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY listing_key, exported_at)
),
runs AS (
    SELECT listing_key, mls_status, list_price, run, min(exported_at) AS valid_from, count(*) AS export_count
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY listing_key ORDER BY exported_at)
                - row_number() OVER (PARTITION BY listing_key, mls_status, list_price ORDER BY exported_at) AS run
        FROM kept
    )
    GROUP BY ALL
)
SELECT
    listing_key,
    row_number() OVER in_time AS version_no,
    mls_status,
    list_price,
    valid_from,
    lead(valid_from) OVER in_time AS valid_to,
    export_count
FROM runs
WINDOW in_time AS (PARTITION BY listing_key ORDER BY valid_from)
