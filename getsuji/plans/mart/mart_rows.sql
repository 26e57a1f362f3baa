-- uses: categorised_rows, dimension_rows
SELECT date, item, area, large_category, large_category_name, middle_category, middle_category_name, value, unit
FROM categorised_rows LEFT JOIN dimension_rows USING (large_category)
