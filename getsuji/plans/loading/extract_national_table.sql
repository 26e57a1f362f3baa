SELECT nullif(dataset_id, '') AS dataset_id, tab_code, nullif(item, '') AS item, nullif(industry, '') AS industry,
    area_code, nullif(area, '') AS area, nullif(period_label, '') AS period_label, nullif(unit, '') AS unit,
    CASE WHEN regexp_full_match(value_text, '-?[0-9]+([.][0-9]+)?') THEN try_cast(value_text AS DOUBLE) END AS value
FROM source_cells
WHERE tab_code = '001' AND area_code = '00000'
