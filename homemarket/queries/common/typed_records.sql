WITH untyped AS {residential_records}
SELECT
    *,
    coalesce(latitude BETWEEN 32 AND 42 AND longitude BETWEEN -125 AND -114, false) AS in_bounds,
    CASE WHEN postal_code IS NOT NULL AND trim(unparsed_address, ' ') <> ''
        THEN [postal_code, lower(regexp_replace(trim(unparsed_address, ' '), ' +', ' ', 'g'))]
    END AS home
FROM {typed}
