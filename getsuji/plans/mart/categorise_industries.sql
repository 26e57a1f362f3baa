-- uses: observations as raw_rows, categorised_rows
SELECT date, item, area, middle_category_name, large_category, middle_category, value, unit FROM categorised_rows
