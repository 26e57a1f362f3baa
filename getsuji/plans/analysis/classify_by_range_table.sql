-- uses: facts
SELECT tab_code, area_code, middle_category, month, value, min(rule_id) AS rule_id,
    first(rules.large_category ORDER BY rules.rule_id) AS large_category, count(rules.rule_id)::INTEGER AS fitting_rules
FROM facts LEFT JOIN category_ranges AS rules ON middle_category BETWEEN low_code AND high_code
    AND month >= coalesce(valid_from, '-infinity') AND month < coalesce(valid_to, 'infinity')
GROUP BY 1, 2, 3, 4, 5
