WITH used AS (
    SELECT name_kind, raw_name, count(*) AS uses
    FROM (
        SELECT unnest(['city', 'office', 'office']) AS name_kind,
            unnest([city, list_office_name, buyer_office_name]) AS raw_name
        FROM {all_records}
    )
    WHERE raw_name IS NOT NULL
    GROUP BY ALL
),
repaired AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(raw_name, '[\x00-\xFF]+')
            THEN try(decode(unhex(array_to_string([printf('%02x', unicode(c)) FOR c IN string_split(raw_name, '')],
                ''))))
        END AS reread,
        regexp_replace(trim(coalesce(reread, raw_name), ' '), ' +', ' ', 'g') AS spelling
    FROM used
),
winners AS (
    SELECT name_kind AS kind, spelling AS standard_name
    FROM repaired
    GROUP BY name_kind, spelling
    QUALIFY row_number() OVER (PARTITION BY name_kind, lower(spelling) ORDER BY sum(uses) DESC, spelling DESC) = 1
)
SELECT name_kind, raw_name, uses, standard_name
FROM repaired JOIN winners ON kind = name_kind AND lower(standard_name) = lower(spelling)
