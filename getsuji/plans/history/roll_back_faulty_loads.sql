SELECT tab_code, area_code, industry, label AS period_label,
    if(bool_and(faulty), 'deleted', 'restored') AS action,
    last(load_id ORDER BY row_id) AS undone_load_id, max(row_id) AS undone_row_id,
    last(value ORDER BY row_id) AS undone_value, max(row_id) FILTER (NOT faulty) AS restored_row_id,
    last(value ORDER BY row_id) FILTER (NOT faulty) AS restored_value
FROM (
    SELECT *, regexp_replace(period_label, '  p$', '') AS label,
        coalesce(announced_rows <> count(DISTINCT row_id) OVER (PARTITION BY load_id), false) AS faulty
    FROM observations LEFT JOIN load_log USING (load_id)
)
WHERE industry IS NOT NULL AND label IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING last(faulty ORDER BY row_id)
