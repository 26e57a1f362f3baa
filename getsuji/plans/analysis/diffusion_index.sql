-- uses: year_on_year
SELECT tab_code, category, month,
    count(*) FILTER (value > earlier) AS rising, count(*) FILTER (value < earlier) AS falling,
    count(*) FILTER (value = earlier) AS flat, 50 + 50 * avg(sign(value - earlier)) AS diffusion
FROM year_on_year
WHERE earlier IS NOT NULL AND area_code <> '00000'
GROUP BY 1, 2, 3
