-- uses: width_forms
SELECT industry, class_code,
    CASE WHEN class_code IS NULL THEN 'unknown' WHEN surveyed THEN 'surveyed' ELSE 'not_surveyed' END AS status,
    coalesce(ends_with(
        replace(nfc_normalize(translate(industry, variants, plain)), ' ', ''),
        replace(nfc_normalize(translate(class_name, variants, plain)), ' ', '')
    ), false) AS name_matches,
    row_count
FROM width_forms, (
    SELECT industry, count(DISTINCT row_id) AS row_count
    FROM observations
    WHERE regexp_matches(industry, '^[0-9]')
    GROUP BY industry
) LEFT JOIN industry_classes
    ON starts_with(regexp_replace(regexp_extract(industry, '^[0-9]+'), '^4$', '46'), class_code)
QUALIFY row_number() OVER (PARTITION BY industry ORDER BY length(class_code) DESC) = 1
