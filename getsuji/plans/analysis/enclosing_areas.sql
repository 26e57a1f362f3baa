SELECT DISTINCT area_code AS own_code, area_code FROM observations
UNION
SELECT own_code, parent_code
FROM enclosing_areas JOIN areas USING (area_code)
WHERE parent_code IN (SELECT area_code FROM areas)
