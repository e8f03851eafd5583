WITH pairs AS (
    SELECT
        dataset,
        unnest(['property_type', 'close_date', 'living_area', 'days_on_market']) AS column_name,
        unnest([
            property_type,
            close_date,
            if(isfinite(living_area), living_area + 0, NULL)::VARCHAR,
            if(isfinite(days_on_market), days_on_market + 0, NULL)::VARCHAR
        ]) AS original,
        unnest([
            property_type_1,
            close_date_1,
            if(isfinite(living_area_1), living_area_1 + 0, NULL)::VARCHAR,
            if(isfinite(days_on_market_1), days_on_market_1 + 0, NULL)::VARCHAR
        ]) AS twin
    FROM {datasets} LEFT JOIN {residential_records} USING (dataset)
)
SELECT
    dataset,
    column_name,
    count(original || twin) AS both_present,
    count(*) FILTER (original <> twin) AS mismatches,
    count(twin) FILTER (original IS NULL) AS twin_only
FROM pairs
GROUP BY ALL
