-- uses: cells, letter_codes
SELECT *, coalesce(large_category, 'unclassified') AS category, year(month)::INTEGER AS year
FROM cells LEFT JOIN letter_codes USING (middle_category)
WHERE value IS NOT NULL
