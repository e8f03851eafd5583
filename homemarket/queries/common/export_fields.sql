-- Every record of a monthly export, decoded from Latin-1 and split into a list of fields.
WITH decoded AS (
    SELECT *, array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(record_bytes), '..')], '')
        AS line
    FROM export_records JOIN {named_exports} USING (file_name)
    WHERE octet_length(record_bytes) > 0
),
unquoted AS (
    SELECT
        * EXCLUDE (record_bytes, line),
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
            AS texts
    FROM decoded
)
SELECT
    * EXCLUDE (texts),
    [
        if(
            text IN (
                '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
                'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
            ),
            NULL,
            text
        ) FOR text IN texts
    ] AS fields
FROM unquoted
