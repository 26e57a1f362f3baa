-- uses: good_records
SELECT tab_code, area_code, industry, period AS period_label, old_value, if(landed, new_value, old_value) AS value,
    CASE WHEN archived IS NULL THEN 'inserted' WHEN landed IS NULL THEN 'kept'
        WHEN old_value IS NOT DISTINCT FROM new_value THEN 'unchanged' ELSE 'updated' END AS action
FROM (
    SELECT tab_code, area_code, industry, regexp_replace(period_label, '  p$', '') AS period,
        last(value ORDER BY row_id) AS old_value, true AS archived
    FROM observations
    GROUP BY 1, 2, 3, 4
) FULL JOIN (
    SELECT tab_code, area_code, industry, regexp_replace(period_label, '  p$', '') AS period,
        last(value ORDER BY landed_at, file_id, line_no) AS new_value, true AS landed
    FROM good_records
    GROUP BY 1, 2, 3, 4
) USING (tab_code, area_code, industry, period)
WHERE tab_code || area_code || industry || period IS NOT NULL
