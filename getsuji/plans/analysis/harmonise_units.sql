-- uses: facts, width_forms
SELECT tab_code, area_code, middle_category, month, base_unit, value * factor AS amount,
    count(DISTINCT base_unit || factor) OVER (PARTITION BY tab_code, area_code, middle_category) > 1 AS mixed_units
FROM (SELECT *, replace(translate(unit, variants, plain), ' ', '') AS folded FROM facts, width_forms)
LEFT JOIN (
    VALUES ('円', '円', 1), ('千円', '円', 1000), ('百万円', '円', 1000000), ('100万円', '円', 1000000),
        ('人', '人', 1), ('千人', '人', 1000)
) AS units(folded, base_unit, factor) USING (folded)
