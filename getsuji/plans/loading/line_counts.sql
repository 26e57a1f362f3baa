-- uses: landed_lines
SELECT file_id, count(*) FILTER (line_no > 1 AND loadable) AS good_lines,
    count(*) FILTER (line_no > 1 AND NOT loadable) AS bad_lines
FROM landed_files LEFT JOIN landed_lines USING (file_id)
GROUP BY file_id
