-- uses: facts
SELECT tab_code, area_code, large_category, month, published, parts_sum, coalesce(parts, 0) AS part_count,
    CASE WHEN published IS NULL THEN 'no_total' WHEN parts IS NULL THEN 'no_parts'
        WHEN abs(published - parts_sum) <= parts THEN 'ok' ELSE 'differs' END AS status
FROM (
    SELECT tab_code, area_code, letter AS large_category, month, last(value ORDER BY row_id) AS published
    FROM labelled
    WHERE letter IS NOT NULL AND month IS NOT NULL
    GROUP BY 1, 2, 3, 4
    HAVING published IS NOT NULL
) FULL JOIN (
    SELECT tab_code, area_code, large_category, month, sum(value) AS parts_sum, count(*) AS parts
    FROM facts
    WHERE large_category IS NOT NULL
    GROUP BY 1, 2, 3, 4
) USING (tab_code, area_code, large_category, month)
