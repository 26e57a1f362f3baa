-- uses: facts
SELECT tab_code, area_code, middle_category, month, base, 100 * value / base AS index_value
FROM facts JOIN (
    SELECT tab_code, area_code, middle_category, avg(value) AS base
    FROM facts
    WHERE year = 2019
    GROUP BY 1, 2, 3
    HAVING count(*) = 12 AND base > 0
) USING (tab_code, area_code, middle_category)
