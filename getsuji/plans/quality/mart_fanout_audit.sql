-- uses: build_mart
SELECT large_category, count(large_category_name) AS name_count,
    min(large_category_name) AS first_name, max(large_category_name) AS last_name,
    (SELECT count(*) FROM categorised_rows AS own WHERE own.large_category = letters.large_category) AS fact_rows,
    (SELECT count(*) FROM build_mart AS own WHERE own.large_category = letters.large_category) AS mart_rows,
    CASE name_count WHEN 0 THEN 'unnamed' WHEN 1 THEN 'ok' ELSE 'fans_out' END AS status
FROM (SELECT DISTINCT large_category FROM letter_codes) AS letters LEFT JOIN dimension_rows USING (large_category)
GROUP BY large_category
