-- uses: facts
SELECT tab_code, category, month, count(*) AS fact_count, sum(value) AS total,
    count(*) FILTER (provisional) AS provisional_count
FROM facts
WHERE area_code <> '00000'
GROUP BY 1, 2, 3
