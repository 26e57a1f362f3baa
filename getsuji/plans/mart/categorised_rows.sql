-- uses: staged_rows, letter_codes
SELECT *
FROM (
    SELECT *,
        if(regexp_matches(industry, '^4([^0-9]|$)'), 46, try_cast(regexp_extract(industry, '^[0-9][0-9]?') AS INTEGER))
            AS middle_category,
        if(industry = 'その他', industry, if(length(industry) < 2, NULL, industry[3:])) AS middle_category_name
    FROM staged_rows
    WHERE industry NOT IN ('82aうち社会教育，職業・教育支援施設', '82bうち学習塾，教養・技能教授業')
) LEFT JOIN letter_codes USING (middle_category)
WHERE middle_category >= 0 OR middle_category_name = 'その他'
