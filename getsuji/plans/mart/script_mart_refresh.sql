-- uses: load_csv_replace as raw_rows, mart_rows
SELECT 'staged' AS table_name, count(*) AS row_count, sum(value) AS value_sum FROM staged_rows
UNION ALL SELECT 'categorised', count(*), sum(value) FROM categorised_rows
UNION ALL SELECT 'dimension', count(*), NULL FROM dimension_rows
UNION ALL SELECT 'mart', count(*), sum(value) FROM mart_rows
