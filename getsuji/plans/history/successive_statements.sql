-- uses: statements
SELECT *, lag(value) OVER arrival AS value_before, lag(provisional) OVER arrival AS provisional_before
FROM statements
WINDOW arrival AS (PARTITION BY tab_code, area_code, middle_category, month ORDER BY row_id)
