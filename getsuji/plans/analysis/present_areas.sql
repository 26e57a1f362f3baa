SELECT area_code AS own_code, area_code AS present_code, 0 AS steps FROM areas WHERE merged_into IS NULL
UNION ALL
SELECT area_code, present_code, steps + 1 FROM areas JOIN present_areas ON merged_into = own_code
