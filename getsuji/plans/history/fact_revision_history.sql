-- uses: successive_statements
SELECT tab_code, area_code, middle_category, month, (row_number() OVER starts)::INTEGER AS version, value, provisional,
    loaded_at AS valid_from, lead(loaded_at) OVER starts AS valid_to
FROM successive_statements
WHERE value IS DISTINCT FROM value_before OR provisional IS DISTINCT FROM provisional_before
WINDOW starts AS (PARTITION BY tab_code, area_code, middle_category, month ORDER BY row_id)
