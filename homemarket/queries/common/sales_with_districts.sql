WITH points AS {sales_with_metrics}, areas AS {current_areas}
SELECT * FROM points LEFT JOIN {containment} USING (longitude, latitude)
