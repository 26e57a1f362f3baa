-- uses: year_on_year
SELECT a.middle_category AS code_a, b.middle_category AS code_b, count(*) AS points,
    if(count(DISTINCT a.value / a.earlier) > 1 AND count(DISTINCT b.value / b.earlier) > 1,
        corr(ln(a.value / a.earlier), ln(b.value / b.earlier)), NULL) AS correlation
FROM year_on_year AS a JOIN year_on_year AS b USING (tab_code, area_code, month)
WHERE tab_code = '001' AND a.middle_category < b.middle_category
    AND a.value > 0 AND a.earlier > 0 AND b.value > 0 AND b.earlier > 0
GROUP BY 1, 2
HAVING count(*) >= 24
