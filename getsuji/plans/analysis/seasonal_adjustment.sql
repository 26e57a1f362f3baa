-- uses: moving_averages
SELECT tab_code, area_code, middle_category, month, value, trend, factor, value / factor AS adjusted
FROM moving_averages JOIN (
    SELECT tab_code, area_code, middle_category, season,
        avg(value / trend) / avg(avg(value / trend)) OVER series AS factor
    FROM moving_averages
    WHERE trend IS NOT NULL
    GROUP BY 1, 2, 3, 4
    WINDOW series AS (PARTITION BY tab_code, area_code, middle_category)
    QUALIFY count(*) OVER series = 12
) USING (tab_code, area_code, middle_category, season)
