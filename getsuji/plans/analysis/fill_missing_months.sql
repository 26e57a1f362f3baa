-- uses: spanned_months
SELECT tab_code, area_code, middle_category, month,
    coalesce(value, value_before + (value_after - value_before)
        * date_diff('month', month_before, month) / date_diff('month', month_before, month_after)) AS value,
    spanned_months.value IS NULL AS filled
FROM spanned_months
