WITH RECURSIVE keyed AS (SELECT * FROM {typed_records} WHERE listing_key IS NOT NULL),
links AS (
    SELECT a.listing_key, b.listing_key AS other FROM keyed a JOIN keyed b USING (home)
    UNION
    SELECT a.listing_key, b.listing_key FROM keyed a JOIN keyed b USING (latitude, longitude, living_area, year_built)
    WHERE a.in_bounds
),
reached(listing_key, origin) AS (
    SELECT listing_key, listing_key FROM keyed
    UNION
    SELECT other, origin FROM reached JOIN links USING (listing_key) WHERE origin < other
)
SELECT listing_key, min(origin) AS home_id, count(*) OVER (PARTITION BY min(origin)) AS listing_count
FROM reached
GROUP BY listing_key
