-- uses: staged_rows, width_forms
SELECT DISTINCT translate(nullif(industry[1], ''), variants, plain) AS large_category,
    if(industry = '', NULL, industry[2:]) AS large_category_name
FROM staged_rows, width_forms
WHERE NOT regexp_matches(industry, '^([0-9]|(合計|サービス産業計|その他)$)')
