-- uses: good_records as raw_rows, categorised_rows, width_forms
-- Reads `runs`, which each query binds to its own `run` and `started_at`. Every run's mart is built afresh.
WITH loaded AS (
    SELECT run, last(file_id ORDER BY landed_at, file_id) AS file_id
    FROM runs JOIN landed_files ON landed_at < started_at
    GROUP BY run, object_name
)
SELECT run, date, item, area, large_category, large_category_name, middle_category, middle_category_name, value, unit
FROM categorised_rows JOIN loaded USING (file_id)
LEFT JOIN (
    SELECT DISTINCT run, translate(industry[1], variants, plain) AS large_category, industry[2:] AS large_category_name
    FROM (SELECT DISTINCT file_id, industry FROM staged_rows) JOIN loaded USING (file_id), width_forms
) USING (run, large_category)
