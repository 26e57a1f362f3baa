-- uses: extract_national_table as raw_rows, staged_rows
SELECT date, item, industry, area, value, unit FROM staged_rows
