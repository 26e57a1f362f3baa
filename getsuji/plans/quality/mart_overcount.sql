-- uses: observations as raw_rows, categorised_rows, dimension_rows, cells
SELECT tab_code, coalesce(large_category, 'unclassified') AS category, year(month)::INTEGER AS year,
    coalesce(sum(value) FILTER (part = 'current'), 0) AS current_total,
    coalesce(sum(value) FILTER (part = 'restated'), 0) AS restated,
    coalesce(sum(value) FILTER (part = 'withdrawn'), 0) AS withdrawn,
    coalesce(sum(value) FILTER (part = 'sub_row'), 0) AS sub_rows,
    coalesce(sum(value) FILTER (part = 'residual'), 0) AS residual,
    coalesce(sum(value) FILTER (part = 'sloppy_date'), 0) AS sloppy_dates,
    coalesce(sum(value) FILTER (name_no > 1), 0) AS extra_names,
    coalesce(sum(value), 0) AS mart_total
FROM (
    SELECT tab_code, large_category, month, own.value, name_no,
        CASE WHEN name_no > 1 THEN NULL
            WHEN month IS NULL THEN 'sloppy_date'
            WHEN middle_category IS NULL THEN 'residual'
            WHEN contains(own.industry, 'うち') THEN 'sub_row'
            WHEN cells.value IS NULL THEN 'withdrawn'
            WHEN own.row_id = cells.row_id AND copy_no = 1 THEN 'current'
            ELSE 'restated' END AS part
    FROM (SELECT *, row_number() OVER (PARTITION BY row_id) AS copy_no FROM categorised_rows) AS own
    JOIN (SELECT row_id, month FROM labelled) USING (row_id)
    LEFT JOIN cells USING (tab_code, area_code, middle_category, month)
    LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY large_category) AS name_no FROM dimension_rows)
        USING (large_category)
)
GROUP BY 1, 2, 3
