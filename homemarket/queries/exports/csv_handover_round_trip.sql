WITH handed_over AS (
    SELECT
        row_id,
        exported_at,
        listing_key,
        CASE WHEN isfinite(COLUMNS('^(close_price|latitude)$')) THEN COLUMNS('^(close_price|latitude)$') END,
        list_filter(
            [COLUMNS('^(city|postal_code|list_office_name|close_date|bedrooms_total|public_remarks)$')],
            lambda text: text NOT IN (
                '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
                'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
            )
        )[1]
    FROM mls_sold
)
SELECT
    row_id, exported_at, listing_key, city, postal_code, list_office_name, close_date, bedrooms_total,
    close_price, latitude, public_remarks
FROM handed_over
