-- uses: facts
SELECT tab_code, area_code, middle_category, month, value, row_id,
    max(month) FILTER (value IS NOT NULL) OVER upwards AS month_before,
    min(month) FILTER (value IS NOT NULL) OVER downwards AS month_after,
    last_value(value IGNORE NULLS) OVER upwards AS value_before,
    last_value(value IGNORE NULLS) OVER downwards AS value_after
FROM (
    SELECT tab_code, area_code, middle_category,
        unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM facts
    GROUP BY 1, 2, 3
) LEFT JOIN cells USING (tab_code, area_code, middle_category, month)
WINDOW upwards AS (PARTITION BY tab_code, area_code, middle_category ORDER BY month),
    downwards AS (PARTITION BY tab_code, area_code, middle_category ORDER BY month DESC)
