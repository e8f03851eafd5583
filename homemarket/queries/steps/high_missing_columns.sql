SELECT column_name, missing_count, missing_pct, missing_rank
FROM {missing_values}
WHERE dataset = 'sold' AND high_missing
