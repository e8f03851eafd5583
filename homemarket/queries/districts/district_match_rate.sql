WITH per_sale AS (
    SELECT count(*) AS joined, count(school_district) AS named, count(district_id) AS districts
    FROM {sales_with_districts}
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY row_id
)
SELECT
    count(*) AS located_sales,
    coalesce(sum(joined), 0)::BIGINT AS joined_rows,
    coalesce(sum(named), 0)::BIGINT AS matched_rows,
    sum(named) / sum(joined) AS match_share,
    count(*) FILTER (districts >= 1) AS matched_sales,
    count(*) FILTER (districts >= 2) AS multi_district_sales
FROM per_sale
