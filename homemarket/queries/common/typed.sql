-- The enclosing statement's `untyped`, with dates and numbers parsed.
SELECT
    COLUMNS(lambda name: NOT regexp_matches(
        name, '(_date|_price|living_area|acres|built|on_market|below_grade.*|rooms_total.*|itude)$'
    )),
    CASE
        WHEN regexp_full_match(COLUMNS('_date$'), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND left(COLUMNS('_date$'), 4) BETWEEN '1678' AND '2261'
        THEN try_cast(COLUMNS('_date$') AS TIMESTAMP)
    END,
    list_filter(
        [try_cast(regexp_extract(
            COLUMNS('(_price|living_area|acres|built|on_market|below_grade.*|rooms_total.*|itude)$')::VARCHAR,
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$',
            1
        ) AS DOUBLE)],
        lambda number: isfinite(number)
    )[1]
FROM untyped
