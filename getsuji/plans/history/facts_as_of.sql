-- uses: cells
SELECT as_of, tab_code, area_code, middle_category, month, known.value, known.provisional,
    known.value IS DISTINCT FROM cells.value AS changed_since
FROM statements AS known
JOIN cells USING (tab_code, area_code, middle_category, month)
JOIN (VALUES (DATE '2021-01-01'), (DATE '2022-01-01'), (DATE '2023-01-01')) AS days(as_of)
    ON make_timestamp(epoch_us(known.loaded_at)) + INTERVAL 9 HOUR < as_of
QUALIFY known.row_id = max(known.row_id) OVER (PARTITION BY as_of, cells.row_id)
