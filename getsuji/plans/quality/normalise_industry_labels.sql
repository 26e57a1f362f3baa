-- uses: width_forms
SELECT replace(nfc_normalize(translate(industry, variants, plain)), ' ', '') AS normal_label,
    first(industry ORDER BY uses DESC, industry) AS usual_spelling, count(*) AS spellings,
    sum(uses)::BIGINT AS row_count, len(list_distinct(flatten(list(area_codes)))) AS area_count
FROM (
    SELECT industry, count(DISTINCT row_id) AS uses, list(DISTINCT area_code) AS area_codes
    FROM observations
    WHERE industry IS NOT NULL
    GROUP BY industry
), width_forms
GROUP BY 1
