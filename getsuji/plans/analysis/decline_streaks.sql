-- uses: year_on_year
SELECT tab_code, area_code, middle_category, min(month) AS first_month, max(month) AS last_month,
    count(*)::INTEGER AS month_count, sum(earlier - value) AS shortfall, bool_or(is_last) AS ongoing
FROM (
    SELECT *, month - to_months((count(*) FILTER (value < earlier) OVER series)::INTEGER) AS run,
        lead(month) OVER series IS NULL AS is_last
    FROM year_on_year
    WINDOW series AS (PARTITION BY tab_code, area_code, middle_category ORDER BY month)
)
WHERE value < earlier
GROUP BY 1, 2, 3, run
HAVING count(*) >= 3
