-- uses: load_csv_replace as raw_rows, mart_rows
SELECT * FROM mart_rows
