-- uses: facts
SELECT area_code, middle_category, own.month, if(count(*) = 12, sum(past.value), NULL) AS moving_total, fiscal_year,
    sum(past.value) FILTER (past.month >= make_date(fiscal_year, 4, 1)) AS fiscal_to_date,
    (count(*) FILTER (past.month >= make_date(fiscal_year, 4, 1)))::INTEGER AS fiscal_months
FROM (SELECT *, year - (month(month) < 4)::INTEGER AS fiscal_year FROM facts) AS own
JOIN facts AS past USING (tab_code, area_code, middle_category)
WHERE tab_code = '001' AND date_diff('month', past.month, own.month) BETWEEN 0 AND 11
GROUP BY area_code, middle_category, own.month, fiscal_year
