-- uses: extract_national_table as raw_rows, mart_rows
SELECT * FROM mart_rows
