-- uses: statements
SELECT * FROM statements
QUALIFY row_id = max(row_id) OVER (PARTITION BY tab_code, area_code, middle_category, month)
