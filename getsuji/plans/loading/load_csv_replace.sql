-- uses: good_records
SELECT object_name, tab_code, item, industry, area_code, area, period_label, unit, value
FROM good_records
WHERE file_id IN (SELECT last(file_id ORDER BY landed_at, file_id) FROM landed_files GROUP BY object_name)
