-- uses: facts
SELECT tab_code, area_code, middle_category, year,
    months[1] AS m01, months[2] AS m02, months[3] AS m03, months[4] AS m04, months[5] AS m05, months[6] AS m06,
    months[7] AS m07, months[8] AS m08, months[9] AS m09, months[10] AS m10, months[11] AS m11, months[12] AS m12,
    cardinality(months)::INTEGER AS month_count, provisional_months
FROM (
    SELECT tab_code, area_code, middle_category, year, map_from_entries(list((month(month), value))) AS months,
        count_if(provisional)::INTEGER AS provisional_months
    FROM facts
    GROUP BY 1, 2, 3, 4
)
