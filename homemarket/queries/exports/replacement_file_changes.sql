WITH paired AS (SELECT dataset, file_month FROM {named_exports} GROUP BY ALL HAVING count(*) = 2),
untyped AS (
    SELECT * FROM {export_rows} SEMI JOIN paired USING (dataset, file_month)
    WHERE listing_key IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY file_name, listing_key)
),
versions AS {typed}
SELECT
    dataset,
    file_month,
    listing_key,
    CASE WHEN o.record_id IS NULL THEN 'added' WHEN n.record_id IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    o.close_price AS old_close_price,
    n.close_price AS new_close_price,
    o.latitude AS old_latitude,
    n.latitude AS new_latitude,
    o.longitude AS old_longitude,
    n.longitude AS new_longitude
FROM (FROM versions WHERE NOT is_replacement) o
FULL JOIN (FROM versions WHERE is_replacement) n USING (dataset, file_month, listing_key)
WHERE change_type <> 'changed'
    OR o.close_price IS DISTINCT FROM n.close_price
    OR o.latitude IS DISTINCT FROM n.latitude
    OR o.longitude IS DISTINCT FROM n.longitude
