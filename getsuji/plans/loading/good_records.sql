-- uses: landed_lines
SELECT file_id, object_name, landed_at, line_no,
    nullif(fields[1], '') AS tab_code, nullif(fields[2], '') AS item, nullif(fields[3], '') AS industry,
    nullif(fields[4], '') AS area_code, nullif(fields[5], '') AS area, nullif(fields[6], '') AS period_label,
    nullif(fields[7], '') AS unit, try_cast(fields[8] AS DOUBLE) AS value
FROM landed_lines
WHERE line_no > 1 AND loadable
