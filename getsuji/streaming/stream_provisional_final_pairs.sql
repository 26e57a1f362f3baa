-- uses: statements
SELECT early.row_id AS provisional_row_id, late.row_id AS final_row_id,
    early.tab_code, early.area_code, early.middle_category, early.month,
    early.value AS provisional_value, late.value AS final_value
FROM statements AS early LEFT JOIN (SELECT * FROM statements WHERE NOT provisional) AS late
    ON late.tab_code = early.tab_code AND late.area_code = early.area_code
    AND late.middle_category = early.middle_category AND late.month = early.month
    AND epoch_us(late.loaded_at) BETWEEN epoch_us(early.loaded_at) AND epoch_us(early.loaded_at) + 90 * 86400000000
WHERE early.provisional
