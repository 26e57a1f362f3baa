-- uses: facts
SELECT tab_code, area_code, middle_category, trough_month, min(ratio) AS lowest_ratio,
    min(month) FILTER (month >= trough_month AND ratio >= 1) AS recovery_month,
    date_diff('month', trough_month, recovery_month)::INTEGER AS months_to_recover
FROM (
    SELECT tab_code, area_code, middle_category, own.month, own.value / base.value AS ratio,
        first(own.month) OVER (PARTITION BY tab_code, area_code, middle_category ORDER BY ratio, own.month)
            AS trough_month
    FROM facts AS own JOIN facts AS base USING (tab_code, area_code, middle_category)
    WHERE own.year >= 2020 AND base.month = make_date(2019, month(own.month), 1) AND base.value > 0
)
GROUP BY 1, 2, 3, 4
