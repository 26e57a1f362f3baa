-- uses: landed_lines
SELECT file_id, line_no, object_name,
    CASE WHEN fields IS NULL THEN 'quoting' WHEN len(fields) <> 8 THEN 'field_count' ELSE 'value' END AS reason,
    line_text
FROM landed_lines
WHERE line_no > 1 AND NOT loadable
