-- uses: facts, parse_period_labels
SELECT total.tab_code, total.area_code, total.middle_category, total.period_label, published,
    count(value) AS month_count, if(total.tab_code = '002', avg(value), sum(value)) AS from_months,
    CASE WHEN month_count <= date_diff('month', first_day, last_day) THEN 'incomplete'
        WHEN abs(published - from_months) <= month_count THEN 'ok' ELSE 'differs' END AS status
FROM (
    SELECT tab_code, area_code, middle_category, period_label, last(value ORDER BY row_id) AS published
    FROM labelled
    WHERE middle_category IS NOT NULL
        AND regexp_full_match(period_label, '(19|20)[0-9]{2}年(1～3月|4～6月|7～9月|10～12月|度|)')
    GROUP BY 1, 2, 3, 4
    HAVING published IS NOT NULL
) AS total
JOIN parse_period_labels USING (period_label)
LEFT JOIN facts ON facts.tab_code = total.tab_code AND facts.area_code = total.area_code
    AND facts.middle_category = total.middle_category AND month BETWEEN first_day AND last_day
GROUP BY 1, 2, 3, 4, 5, first_day, last_day
