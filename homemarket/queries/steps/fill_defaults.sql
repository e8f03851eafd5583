SELECT
    row_id,
    coalesce(waterfront_yn, 'N') AS waterfront_yn,
    coalesce(basement_yn, 'N') AS basement_yn,
    coalesce(below_grade_finished_area, 0) AS below_grade_finished_area
FROM {typed_sales}
