-- uses: year_on_year
SELECT area_code, month, sum(earlier) AS earlier_total, sum(value) AS current_total,
    sum(earlier * industry_growth) AS expected_total, any_value(growth) AS overall_factor,
    expected_total / (earlier_total * overall_factor) AS mix_factor, current_total / expected_total AS local_factor
FROM (
    SELECT *, sum(value) OVER everywhere / sum(earlier) OVER everywhere AS growth,
        sum(value) OVER same_industry / sum(earlier) OVER same_industry AS industry_growth
    FROM year_on_year
    WHERE tab_code = '001' AND area_code <> '00000' AND value > 0 AND earlier > 0
    WINDOW everywhere AS (PARTITION BY month), same_industry AS (PARTITION BY month, middle_category)
)
GROUP BY 1, 2
