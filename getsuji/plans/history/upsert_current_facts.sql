-- uses: cells
SELECT tab_code, area_code, middle_category, month, row_id, value, unit, loaded_at, provisional FROM cells
