-- uses: sound_records as raw_rows, mart_rows
SELECT * FROM mart_rows
