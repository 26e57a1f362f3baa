-- uses: width_forms
SELECT dataset_id, tab_code,
    CASE WHEN folded = '' THEN '(blank)' WHEN regexp_matches(folded, '[0-9]') THEN '(number)'
        ELSE lower(folded) END AS mark,
    count(*) AS cell_count, count(annotation) AS annotated_count, count(*) / max(size) AS share
FROM (
    SELECT *, count(*) OVER (PARTITION BY dataset_id, tab_code) AS size,
        replace(replace(translate(coalesce(value_text, ''), variants, plain), '…', '...'), ' ', '') AS folded
    FROM source_cells, width_forms
)
WHERE value_text IS NULL OR NOT regexp_full_match(value_text, '-?[0-9]+([.][0-9]+)?')
GROUP BY 1, 2, 3
