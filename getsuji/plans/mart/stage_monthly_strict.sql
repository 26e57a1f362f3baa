-- uses: labelled, width_forms
SELECT row_id, verdict,
    if(verdict = 'quarantined', NULL, try_strptime(split_part(folded, '月', 1), '%Y年%m')::DATE) AS month,
    if(verdict = 'quarantined', NULL, ends_with(folded, 'p')) AS provisional,
    period_label, industry, area_code, value
FROM (
    SELECT *, replace(translate(period_label, variants, plain), ' ', '') AS folded,
        CASE WHEN month IS NOT NULL THEN 'clean'
            WHEN regexp_full_match(folded, '(19|20)[0-9]{2}年(0?[1-9]|1[0-2])月分?p?') THEN 'repaired'
            ELSE 'quarantined' END AS verdict
    FROM labelled, width_forms
    WHERE regexp_matches(period_label, '年..?月')
)
