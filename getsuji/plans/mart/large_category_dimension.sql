-- uses: observations as raw_rows, dimension_rows
SELECT * FROM dimension_rows
