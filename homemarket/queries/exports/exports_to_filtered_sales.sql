WITH untyped AS (SELECT * FROM {combined_exports} WHERE dataset = 'sold' AND file_month BETWEEN '202401' AND '202606'),
points AS {typed},
areas AS (SELECT * FROM {filed_areas} WHERE file_name = 'districts_2023.geojson'),
screened AS (SELECT * FROM points LEFT JOIN {containment} USING (longitude, latitude))
SELECT
    file_name, listing_key, school_district, close_price, living_area, days_on_market,
    coalesce(strftime(close_date, '%Y-%m'), 'NaT') AS yr_mo,
    close_price / nullif(original_list_price, 0) AS price_ratio,
    close_price / nullif(living_area, 0) AS price_per_sq_ft
FROM {outliers}
WHERE NOT flag_any_outlier
