-- uses: facts
SELECT facts.*, earlier
FROM facts LEFT JOIN (
    SELECT tab_code, area_code, middle_category, (month + INTERVAL 1 YEAR)::DATE AS month, value AS earlier FROM facts
) USING (tab_code, area_code, middle_category, month)
