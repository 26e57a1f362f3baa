-- uses: line_counts
SELECT file_id, object_name, good_lines, bad_lines, verdict,
    verdict = 'ok' AND row_number() OVER (PARTITION BY object_name, verdict ORDER BY landed_at DESC, file_id DESC) = 1
        AS last_sound
FROM (
    SELECT *, CASE WHEN coalesce(csv_text, '') = '' THEN 'empty'
        WHEN fields IS DISTINCT FROM
            ['tab_code', '集計項目', '活動別産業区分', 'area_code', '地域', '時間軸（年・期・月の別）', 'unit', 'value']
            THEN 'bad_header'
        WHEN bad_lines > 0 THEN 'bad_lines'
        WHEN good_lines = 0 THEN 'no_rows'
        ELSE 'ok' END AS verdict
    FROM landed_files JOIN line_counts USING (file_id)
    LEFT JOIN (SELECT file_id, fields FROM landed_lines WHERE line_no = 1) USING (file_id)
)
