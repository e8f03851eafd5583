SELECT
    dataset,
    field,
    category,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY dataset, field) AS share,
    row_number() OVER (PARTITION BY dataset, field ORDER BY count(*) DESC, category) AS frequency_rank
FROM {all_records} UNPIVOT (category FOR field IN (property_type, property_sub_type))
GROUP BY dataset, field, category
