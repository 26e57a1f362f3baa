-- uses: statements
SELECT tab_code, area_code, middle_category, month, first(value ORDER BY row_id) AS first_value,
    last(value ORDER BY row_id) AS current_value, max(row_id) AS current_row_id,
    CASE WHEN current_value IS NULL THEN 'withdrawn' WHEN current_value > first_value THEN 'up' ELSE 'down' END AS alert
FROM statements
GROUP BY 1, 2, 3, 4
HAVING first_value IS NOT NULL AND coalesce(10 * abs(current_value - first_value) > abs(first_value), true)
