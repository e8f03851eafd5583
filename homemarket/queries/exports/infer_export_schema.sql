WITH positions AS (
    SELECT file_name, dataset, file_month, unnest(header) AS name, generate_subscripts(header, 1) AS place
    FROM {named_exports}
    WHERE is_chosen AND file_month BETWEEN '202401' AND '202604'
),
named AS (
    SELECT *, concat(name, '.' || nullif(row_number() OVER (PARTITION BY file_name, name ORDER BY place) - 1, 0))
        AS column_name
    FROM positions
),
cells AS (
    SELECT named.*, fields[place] AS value FROM named LEFT JOIN {export_fields} USING (file_name)
)
SELECT
    dataset,
    column_name,
    count(DISTINCT file_name) AS file_count,
    min(file_month) AS first_month,
    max(file_month) AS last_month,
    count(value) AS value_count,
    count(*) FILTER (
        regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(value AS DOUBLE))
    ) AS number_count,
    CASE
        WHEN value_count = 0 THEN 'empty'
        WHEN column_name = 'PostalCode' THEN 'text'
        WHEN bool_and(regexp_full_match(value, '[+-]?\d+')) THEN 'integer'
        WHEN number_count = value_count THEN 'number'
        WHEN bool_and(value IN ('True', 'False')) THEN 'boolean'
        ELSE 'text'
    END AS inferred_type
FROM cells
GROUP BY dataset, column_name
