-- uses: facts
SELECT tab_code, area_code, middle_category, own.month, own.value,
    median(near.value) AS typical, mad(near.value) AS spread
FROM facts AS own JOIN facts AS near USING (tab_code, area_code, middle_category)
WHERE abs(date_diff('month', own.month, near.month)) BETWEEN 1 AND 6
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) >= 6 AND abs(own.value - typical) > greatest(10 * spread, abs(typical) / 2)
