-- uses: facts
SELECT tab_code, area_code, middle_category, month, item, area, large_category, large_category_name,
    if(length(industry) < 2, NULL, industry[3:]) AS middle_category_name, value, unit
FROM facts LEFT JOIN (
    SELECT letter AS large_category, regexp_replace(industry[2:], '[ \x{3000}]', '', 'g') AS large_category_name
    FROM labelled
    WHERE letter IS NOT NULL AND large_category_name <> ''
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY letter ORDER BY count(*) DESC, large_category_name) = 1
) USING (large_category)
