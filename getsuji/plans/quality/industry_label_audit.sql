-- uses: labelled, letter_codes
SELECT industry,
    CASE WHEN industry IN ('合計', 'サービス産業計') THEN 'total'
        WHEN industry = 'その他' THEN 'residual'
        WHEN industry IN ('82aうち社会教育，職業・教育支援施設', '82bうち学習塾，教養・技能教授業') THEN 'excluded_sub_row'
        WHEN regexp_matches(industry, '^[0-9].*うち') THEN 'counted_sub_row'
        WHEN large_category IS NOT NULL THEN 'middle'
        WHEN middle_category IS NOT NULL THEN 'unclassified_code'
        WHEN letter IS NOT NULL THEN 'major'
        ELSE 'stray' END AS role,
    count(*) AS row_count, count(DISTINCT area_code) AS area_count, min(loaded_at) AS first_loaded_at
FROM observations
JOIN (SELECT DISTINCT industry, middle_category, letter FROM labelled) USING (industry)
LEFT JOIN letter_codes USING (middle_category)
WHERE regexp_matches(period_label, '年..?月')
GROUP BY 1, 2
