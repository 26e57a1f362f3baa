-- uses: facts
SELECT tab_code, area_code, middle_category, own.month, month(own.month) AS season, own.value,
    if(count(*) = 13, sum(near.value / if(abs(date_diff('month', own.month, near.month)) = 6, 24, 12)), NULL) AS trend
FROM facts AS own JOIN facts AS near USING (tab_code, area_code, middle_category)
WHERE own.value > 0 AND near.value > 0 AND abs(date_diff('month', own.month, near.month)) <= 6
GROUP BY 1, 2, 3, 4, 5, 6
