WITH whole AS (WITH market_records AS {typed_records} FROM {summarized}),
earlier AS (WITH market_records AS (FROM {typed_records} WHERE exported_at < '2026-06-01') FROM {summarized}),
later AS (WITH market_records AS (FROM {typed_records} WHERE exported_at >= '2026-06-01') FROM {summarized})
SELECT
    whole.*,
    CASE WHEN earlier.new_listings IS NULL THEN 'inserted' WHEN later.new_listings IS NULL THEN 'kept'
        ELSE 'updated' END
        AS refresh_action
FROM whole
LEFT JOIN earlier USING (city, county_or_parish, postal_code, property_sub_type, yr_mo)
LEFT JOIN later USING (city, county_or_parish, postal_code, property_sub_type, yr_mo)
