-- uses: year_on_year
SELECT tab_code, area_code, month, category, sum(value) AS current_total, sum(earlier) AS earlier_total,
    if(max(base) > 0, (current_total - earlier_total) / max(base), NULL) AS contribution
FROM (SELECT *, sum(earlier) OVER (PARTITION BY tab_code, area_code, month) AS base FROM year_on_year)
WHERE earlier IS NOT NULL
GROUP BY 1, 2, 3, 4
