-- uses: facts
SELECT *, total / sum(total) OVER (PARTITION BY area_code, year) AS local_share,
    sum(total) OVER (PARTITION BY middle_category, year) / sum(total) OVER (PARTITION BY year) AS overall_share,
    local_share / overall_share AS quotient
FROM (
    SELECT area_code, middle_category, year, sum(value) AS total
    FROM facts
    WHERE tab_code = '001' AND area_code <> '00000' AND value > 0
    GROUP BY 1, 2, 3
)
