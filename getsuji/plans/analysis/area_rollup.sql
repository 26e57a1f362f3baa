-- uses: facts, enclosing_areas
SELECT enclosing_areas.area_code, tab_code, month, sum(value) AS total, count(DISTINCT own_code) AS reporting_areas
FROM facts JOIN enclosing_areas ON facts.area_code = own_code
WHERE own_code <> '00000'
GROUP BY 1, 2, 3
