SELECT load_id, tab_code, area_code, industry, period_label, count(*) AS statements,
    count(DISTINCT [value]) > 1 AS conflicting, min(value) AS lowest_value, max(value) AS highest_value,
    max(row_id) AS last_row_id, last(value ORDER BY row_id) AS last_value
FROM (SELECT DISTINCT * FROM observations WHERE industry IS NOT NULL AND period_label IS NOT NULL)
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) > 1
