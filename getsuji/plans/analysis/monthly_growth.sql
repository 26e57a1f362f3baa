-- uses: year_on_year
SELECT tab_code, area_code, middle_category, month, value,
    if(previous > 0, (value - previous) / previous, NULL) AS month_on_month,
    if(earlier > 0, (value - earlier) / earlier, NULL) AS year_on_year
FROM year_on_year LEFT JOIN (
    SELECT tab_code, area_code, middle_category, (month + INTERVAL 1 MONTH)::DATE AS month, value AS previous FROM facts
) USING (tab_code, area_code, middle_category, month)
