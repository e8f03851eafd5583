SELECT
    file_name,
    lower(regexp_extract(file_name, '^[A-Za-z]+')) AS dataset,
    regexp_extract(file_name, '\d{6}') AS file_month,
    contains(file_name, '_filled') AS is_replacement,
    is_replacement = max(is_replacement) OVER (PARTITION BY dataset, file_month) AS is_chosen,
    string_split(header_line, ',') AS header
FROM export_files
WHERE regexp_full_match(file_name, '(Listing|Sold)\d{6}(_filled)?\.csv')
