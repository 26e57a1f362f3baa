-- uses: spanned_months
SELECT tab_code, area_code, middle_category, min(month) AS first_missing, max(month) AS last_missing,
    count(*)::INTEGER AS missing_months, count(row_id)::INTEGER AS withheld_months
FROM spanned_months
WHERE value IS NULL
GROUP BY 1, 2, 3, month_before
