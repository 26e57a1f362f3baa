-- uses: cells, reconcile_major_totals
SELECT tab_code, area_code, large_category, month, middle_category,
    published - coalesce(parts_sum, 0) AS implied_value, (part_count + 1) / 2 AS margin
FROM (
    SELECT * FROM cells JOIN letter_codes USING (middle_category)
    QUALIFY count(*) OVER (PARTITION BY tab_code, area_code, large_category, month)
        = count(DISTINCT middle_category) OVER (PARTITION BY tab_code, area_code, large_category)
)
JOIN reconcile_major_totals USING (tab_code, area_code, large_category, month)
WHERE value IS NULL AND published IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY tab_code, area_code, large_category, month) = 1
