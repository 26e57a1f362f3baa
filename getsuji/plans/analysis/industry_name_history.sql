-- uses: facts, width_forms
SELECT tab_code, area_code, middle_category, min(month) AS first_month, max(month) AS last_month, name,
    count(*) AS fact_count, current_name
FROM (
    SELECT *, replace(nfc_normalize(translate(industry[3:], variants, plain)), ' ', '') AS name,
        row_number() OVER (PARTITION BY tab_code, area_code, middle_category ORDER BY month)
            - row_number() OVER (PARTITION BY tab_code, area_code, middle_category, name ORDER BY month) AS run,
        first(name) OVER (PARTITION BY tab_code, area_code, middle_category ORDER BY month DESC) AS current_name
    FROM facts, width_forms
)
GROUP BY 1, 2, 3, name, run, current_name
