WITH donors AS (SELECT * FROM {typed_records} WHERE in_bounds),
by_home AS (SELECT home, median(latitude) AS y, median(longitude) AS x, count(*) AS n FROM donors GROUP BY ALL),
by_code AS (SELECT postal_code, median(latitude) AS y, median(longitude) AS x, count(*) AS n FROM donors GROUP BY ALL)
SELECT
    row_id,
    coalesce(by_home.y, by_code.y) AS latitude,
    coalesce(by_home.x, by_code.x) AS longitude,
    CASE WHEN by_home.n > 0 THEN 'home' WHEN by_code.n > 0 THEN 'postal_code' ELSE 'none' END AS fill_source,
    coalesce(by_home.n, by_code.n, 0) AS donor_count
FROM {typed_listings} listing
LEFT JOIN by_home USING (home)
LEFT JOIN by_code USING (postal_code)
WHERE listing.latitude IS NULL OR listing.longitude IS NULL
