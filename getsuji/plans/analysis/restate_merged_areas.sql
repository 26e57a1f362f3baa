-- uses: facts, present_areas
SELECT tab_code, coalesce(present_code, area_code) AS area_code, middle_category, month, sum(value) AS total,
    count(*) AS source_areas, coalesce(max(steps), 0) AS longest_chain
FROM facts LEFT JOIN present_areas ON area_code = own_code
GROUP BY 1, 2, 3, 4
