-- uses: facts
SELECT area_code, category, year, count(*) AS pairs, sum(sales.value) AS sales_total,
    sum(persons.value) AS person_months, sales_total / person_months AS sales_per_person
FROM facts AS sales JOIN facts AS persons USING (area_code, middle_category, month, category, year)
WHERE sales.tab_code = '001' AND persons.tab_code = '002' AND persons.value > 0
GROUP BY 1, 2, 3
