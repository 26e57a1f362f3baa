-- uses: labelled
SELECT tab_code, area_code, month,
    max(value) FILTER (industry = '合計') AS grand_total,
    max(value) FILTER (industry = 'サービス産業計') AS service_total,
    max(value) FILTER (industry = 'その他') AS residual,
    sum(value) FILTER (letter IS NOT NULL) AS majors_sum,
    abs(majors_sum - service_total) <= 5 AS majors_ok,
    abs(service_total + residual - grand_total) <= 1 AS grand_ok
FROM (
    SELECT * FROM labelled
    WHERE month IS NOT NULL AND (letter IS NOT NULL OR industry IN ('合計', 'サービス産業計', 'その他'))
    QUALIFY row_id = max(row_id) OVER (PARTITION BY tab_code, area_code, month, coalesce(letter, industry))
)
GROUP BY 1, 2, 3
