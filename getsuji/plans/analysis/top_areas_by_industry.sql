-- uses: facts
SELECT middle_category, year, (row_number() OVER (industry_year ORDER BY total DESC, area_code))::INTEGER AS rank,
    area_code, area_name, total,
    if(sum(total) OVER industry_year > 0, total / sum(total) OVER industry_year, NULL) AS share
FROM (
    SELECT middle_category, year, area_code, sum(value) AS total
    FROM facts
    WHERE tab_code = '001' AND area_code <> '00000'
    GROUP BY 1, 2, 3
) LEFT JOIN areas USING (area_code)
WINDOW industry_year AS (PARTITION BY middle_category, year)
QUALIFY rank <= 10
