-- uses: observations as raw_rows, mart_rows
SELECT * FROM mart_rows
