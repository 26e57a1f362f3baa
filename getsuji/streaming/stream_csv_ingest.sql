-- uses: good_records as raw_rows, staged_rows
SELECT file_id, line_no, date, item, industry, area, value, unit FROM staged_rows
