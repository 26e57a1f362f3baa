-- uses: line_counts
SELECT file_id, object_name, good_lines AS loaded_rows, bad_lines AS rejected_rows,
    (sum(good_lines) OVER (ORDER BY landed_at, file_id))::BIGINT AS table_rows
FROM landed_files JOIN line_counts USING (file_id)
