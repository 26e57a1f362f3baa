-- uses: landed_lines
SELECT file_id, line_no, picked[1] AS tab_code, picked[2] AS item, picked[3] AS industry, picked[4] AS area_code,
    picked[5] AS area, picked[6] AS period_label, picked[7] AS unit, try_cast(picked[8] AS DOUBLE) AS value
FROM (
    SELECT file_id, line_no, [nullif(fields[list_position(names, name)], '') FOR name IN needed] AS picked
    FROM landed_lines JOIN (
        SELECT file_id, fields AS names,
            ['tab_code', '集計項目', '活動別産業区分', 'area_code', '地域', '時間軸（年・期・月の別）', 'unit', 'value'] AS needed
        FROM landed_lines
        WHERE line_no = 1
    ) USING (file_id)
    WHERE line_no > 1 AND len(fields) = len(names) AND list_has_all(names, needed)
        AND len([name FOR name IN names IF list_contains(needed, name)]) = 8
)
WHERE picked[8] IS NULL OR regexp_full_match(picked[8], '-?[0-9]+([.][0-9]+)?')
